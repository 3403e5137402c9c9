SELECT row_number() OVER (ORDER BY v.updated_at DESC NULLS LAST, voucher_key) AS position,
       voucher_key, trim(v.company_id, ' ') AS company_id, trim(tran_id, ' ') AS invoice_number,
       tran_date AS invoice_date, post_date, receipt_date AS invoice_receipt_date, due_date,
       tran_amount AS invoice_amount, purchase_amount, balance, v.status AS status_code,
       coalesce(MAP {1: 'Closed', 2: 'Open'}[v.status], 'Unknown') AS status,
       trim(tran_comment, ' ') AS invoice_description, created_at, v.updated_at,
       vendor_key AS vend_key, trim(party_id, ' ') AS vendor_id, trim(party_name, ' ') AS vendor_name
FROM voucher v JOIN party ON party_key = vendor_key AND party_type = 'VENDOR'
WHERE balance <> 0
