-- uses: normalize_invoice_headers
SELECT date_trunc('hour', received_at) AS hour_start, coalesce(upper(h.company_id), '') AS company_id,
       count(*) AS arrival_count, count(*) - count(invoice_type) AS rejected_count,
       coalesce(sum(total_amount), 0) AS amount_total
FROM invoice_arrival LEFT JOIN normalize_invoice_headers h USING (arrival_seq)
GROUP BY 1, 2
