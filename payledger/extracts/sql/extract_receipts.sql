-- uses: order_distributions
SELECT row_number() OVER (ORDER BY r.tran_date DESC, r.tran_id NULLS FIRST, seq_no NULLS FIRST,
                                   rcvr_line_key, dist_index) AS position,
       receipt_key, trim(r.tran_id, ' ') AS receipt_number, r.tran_date AS receipt_date,
       trim(r.company_id, ' ') AS company_id, trim(party_id, ' ') AS vendor_id,
       trim(party_name, ' ') AS vendor_name, rcvr_line_key AS receipt_line_key,
       seq_no AS receipt_line_number, po_line_key, r.unit_cost, tax_amount,
       trim(o.tran_id, ' ') AS po_number, po_line_number, item_key,
       trim(description, ' ') AS line_description, COLUMNS('^quantity_'), gl_account_key
FROM receipt_line r
JOIN party ON party_key = r.vendor_key AND party_type = 'VENDOR'
LEFT JOIN po_line USING (po_line_key)
LEFT JOIN purchase_order o USING (po_key)
LEFT JOIN order_distributions USING (po_line_key)
WHERE r.tran_date >= TIMESTAMP '2024-01-01'
