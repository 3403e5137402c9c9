-- uses: unpaid_vouchers, distributed_voucher_lines
SELECT row_number() OVER (ORDER BY v.position, line_number NULLS FIRST, voucher_line_key,
                                   dist_index) AS position,
       v.voucher_key, invoice_number, invoice_date, due_date, company_id, vend_key, vendor_id,
       vendor_name, l.* EXCLUDE (voucher_key, dist_index)
FROM unpaid_vouchers v JOIN distributed_voucher_lines l ON l.voucher_key = v.voucher_key
