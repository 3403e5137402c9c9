SELECT *,
       nullif(regexp_replace(company_id, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g'), '') AS company,
       left(invoice_number, 15) AS tran_no, printf('Q%09d', staging_id) AS voucher_no,
       coalesce(export_date, created_at::DATE) AS post_date,
       coalesce(len(staged_lines), 0)::INT AS line_count
FROM staged_invoice
