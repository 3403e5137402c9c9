-- uses: waiting_vouchers
SELECT r.staging_id, r.event_seq, count(*) AS header_count, sum(w.line_count)::BIGINT AS detail_count,
       CASE WHEN header_count > 1 THEN -4 WHEN count(*) FILTER (w.vendor = r.vendor) = 0 THEN -1
            WHEN detail_count = 0 THEN -3 ELSE 0 END AS code
FROM waiting_vouchers r JOIN waiting_vouchers w USING (tran_no)
WHERE r.event_seq IS NOT NULL
GROUP BY r.staging_id, r.event_seq
