-- uses: staged_with_keys
SELECT staging_id, v.voucher_key, tran_amount
FROM voucher v
JOIN party ON party_key = v.vendor_key AND party_type = 'VENDOR'
JOIN staged_with_keys s ON nullif(trim(s.company_id, ' '), '') = trim(v.company_id, ' ')
 AND nullif(trim(s.tran_no, ' '), '') = trim(v.tran_no, ' ')
 AND nullif(trim(s.vendor_id, ' '), '') = trim(party_id, ' ')
