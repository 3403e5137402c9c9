-- uses: normalize_invoice_headers, validate_invoices, find_unstorable_values
WITH earlier AS (
  SELECT staging_id, status, created_at,
         [nullif(upper(regexp_replace(part, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g')), '')
          FOR part IN [company_id, vendor_id, invoice_number]] AS identity
  FROM staged_invoice
), arrivals AS (
  SELECT arrival_seq, received_at, codes,
         CASE WHEN company_id || vendor_id || invoice_number IS NOT NULL
              THEN [upper(company_id), upper(vendor_id), upper(invoice_number)] END AS identity,
         CASE WHEN invoice_type IS NULL THEN 'REJECTED' WHEN codes IS NOT NULL THEN 'INVALID'
              WHEN arrival_seq IN (SELECT arrival_seq FROM find_unstorable_values) THEN 'UNSTORABLE'
              ELSE 'STAGED' END AS alone
  FROM invoice_arrival
  LEFT JOIN normalize_invoice_headers USING (arrival_seq)
  LEFT JOIN (SELECT arrival_seq, list(code ORDER BY error_no) AS codes
             FROM validate_invoices GROUP BY arrival_seq) USING (arrival_seq)
), judged AS (
  SELECT *, if(identity IS NOT NULL AND (
                 identity IN (SELECT identity FROM earlier WHERE list_count(identity) = 3)
                 OR arrival_seq > min(arrival_seq) FILTER (alone = 'STAGED') OVER (PARTITION BY identity)),
               'DUPLICATE', alone) AS verdict
  FROM arrivals
), numbered AS (
  SELECT *, CASE WHEN verdict = 'STAGED' THEN (SELECT coalesce(max(staging_id), 0) FROM earlier)
                   + row_number() OVER (PARTITION BY verdict ORDER BY arrival_seq) END AS staging_id
  FROM judged
)
SELECT arrival_seq, verdict, n.staging_id, e.staging_id AS existing_staging_id,
       e.status AS existing_status, e.created_at AS existing_created_at,
       if(verdict = 'INVALID', codes, []) AS error_codes
FROM numbered n
LEFT JOIN (SELECT * FROM earlier UNION ALL
           SELECT staging_id, 'READY', received_at, identity FROM numbered WHERE verdict = 'STAGED') e
       ON if(verdict = 'DUPLICATE', n.identity, NULL) = e.identity
QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY e.staging_id DESC) = 1
