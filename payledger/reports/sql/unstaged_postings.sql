-- uses: staged_postings
SELECT voucher_key, company_id, vendor_key, tran_no, tran_date, tran_amount
FROM voucher ANTI JOIN staged_postings USING (voucher_key)
