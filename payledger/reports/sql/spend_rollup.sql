SELECT CASE grouping(company_id, spend_month, vendor_key)
         WHEN 0 THEN 'VENDOR' WHEN 1 THEN 'MONTH' WHEN 3 THEN 'COMPANY' ELSE 'TOTAL' END AS level,
       company_id, spend_month, vendor_key, count(*) AS line_count,
       count(DISTINCT voucher_key) AS voucher_count,
       coalesce(sum(line_amount) FILTER (po_line_key IS NOT NULL), 0) AS order_spend,
       coalesce(sum(line_amount) FILTER (po_line_key IS NULL), 0) AS other_spend
FROM voucher_line
JOIN (SELECT voucher_key, vendor_key, trim(company_id, ' ') AS company_id,
             date_trunc('month', tran_date)::DATE AS spend_month FROM voucher) USING (voucher_key)
GROUP BY ROLLUP (company_id, spend_month, vendor_key)
HAVING count(*) > 0
