SELECT 'party' AS table_name, count(*) AS row_count, min(party_key) AS min_key,
       max(party_key) AS max_key, NULL::DECIMAL(38,4) AS amount_total FROM party
UNION ALL SELECT 'gl_account', count(*), min(gl_account_key), max(gl_account_key), NULL FROM gl_account
UNION ALL SELECT 'purchase_order', count(*), min(po_key), max(po_key), NULL FROM purchase_order
UNION ALL SELECT 'voucher', count(*), min(voucher_key), max(voucher_key),
                 coalesce(sum(tran_amount), 0) FROM voucher
UNION ALL SELECT 'voucher_line', count(*), min(voucher_line_key), max(voucher_line_key),
                 coalesce(sum(line_amount), 0) FROM voucher_line
UNION ALL SELECT 'po_line', count(*), min(po_line_key), max(po_line_key),
                 coalesce(sum(line_amount), 0) FROM po_line
UNION ALL SELECT 'receipt_line', count(*), min(rcvr_line_key), max(rcvr_line_key),
                 coalesce(sum(tax_amount), 0) FROM receipt_line
UNION ALL SELECT 'ar_invoice', count(*), min(invoice_key), max(invoice_key),
                 coalesce(sum(tran_amount), 0) FROM ar_invoice
