-- uses: staged_with_keys
SELECT company AS company_id, rtrim(s.tran_no, ' ') AS tran_no, count(*) AS invoice_count,
       count(DISTINCT rtrim(invoice_number, ' ')) AS number_count,
       count(DISTINCT rtrim(vendor_id, ' ')) AS vendor_count,
       min(staging_id) AS first_staging_id, max(staging_id) AS last_staging_id,
       CASE WHEN number_count > 1 THEN 'TRUNCATION' WHEN vendor_count > 1 THEN 'OTHER_VENDOR'
            ELSE 'REPEAT' END AS cause
FROM staged_with_keys s
WHERE company IS NOT NULL AND rtrim(s.tran_no, ' ') <> ''
GROUP BY 1, 2
HAVING invoice_count > 1
