-- uses: import_prepare, group_import_batches, voucher_headers, voucher_details
SELECT session_key, batch_no, b.company_id, batch_date,
       count(h.staging_id) AS header_count, sum(detail_count)::BIGINT AS detail_count,
       coalesce(sum(tran_amount), 0)::DECIMAL(38,4) AS header_total,
       coalesce(sum(amount), 0)::DECIMAL(38,4) AS detail_total
FROM import_prepare p
JOIN group_import_batches b USING (batch_no)
LEFT JOIN voucher_headers h ON h.staging_id = p.staging_id AND p.status = 'PUSHED'
LEFT JOIN (SELECT staging_id, sum(amount) AS amount FROM voucher_details GROUP BY staging_id) d
       ON d.staging_id = h.staging_id
WHERE NOT resumed
GROUP BY ALL
