-- uses: unpaid_vouchers, distributed_voucher_lines
SELECT v.*, coalesce(lines, []) AS lines
FROM unpaid_vouchers v
LEFT JOIN (
  SELECT voucher_key, list(struct_pack(
           voucher_line_key, line_number, l.po_line_key, l.rcvr_line_key, l.item_key, l.description,
           extended_comment, l.unit_cost, unit_cost_exact, unit_meas_key, l.line_amount,
           s_tax_class_key, match_status, return_type, target_company_id, o.po_key,
           po_number := trim(o.tran_id, ' '), receipt_key := receipt_key,
           receipt_number := trim(r.tran_id, ' '), receipt_date := r.tran_date,
           quantity_ordered := quantity_ordered, quantity_received := quantity_received,
           quantity_invoiced := quantity_invoiced,
           quantity_open_to_receive := quantity_open_to_receive,
           quantity_returned_for_credit := quantity_returned_for_credit,
           quantity_returned_for_replacement := quantity_returned_for_replacement,
           gl_account_key := gl_account_key, gl_account_number := gl_account_number,
           gl_account_description := gl_account_description,
           calculated_invoice_quantity := calculated_invoice_quantity)
         ORDER BY line_number NULLS FIRST, voucher_line_key, dist_index) AS lines
  FROM distributed_voucher_lines l
  LEFT JOIN (po_line p JOIN purchase_order o USING (po_key)) ON p.po_line_key = l.po_line_key
  LEFT JOIN receipt_line r ON r.rcvr_line_key = l.rcvr_line_key
  GROUP BY voucher_key
) USING (voucher_key)
