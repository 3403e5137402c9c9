-- uses: staged_with_keys
SELECT staging_id, s.tran_no, s.voucher_no, source, c.voucher_key, tran_id
FROM staged_with_keys s
LEFT JOIN (
  SELECT 'LOG' AS source, unnest(voucher_log, max_depth := 2) FROM import_session
  UNION ALL BY NAME SELECT 'PENDING' AS source, unnest(pending_vouchers, max_depth := 2) FROM import_session
  UNION ALL BY NAME SELECT 'POSTED' AS source, voucher_key, company_id, tran_no, tran_id FROM voucher
) c ON rtrim(c.company_id, ' ') = company AND rtrim(c.tran_no, ' ') = rtrim(s.tran_no, ' ')
   AND (source <> 'LOG' OR rtrim(c.voucher_no, ' ') = s.voucher_no)
WHERE status = 'PUSHED'
QUALIFY row_number() OVER (PARTITION BY staging_id
                           ORDER BY c.voucher_key DESC NULLS LAST, source, tran_id DESC NULLS LAST) = 1
