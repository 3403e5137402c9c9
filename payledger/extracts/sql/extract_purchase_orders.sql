-- uses: order_distributions
SELECT row_number() OVER (ORDER BY tran_date DESC NULLS LAST, tran_id NULLS FIRST, po_key) AS position,
       po_key, vendor_key AS vend_key, tran_id AS po_number, tran_date AS po_date, o.company_id,
       party_id AS vendor_id, party_name AS vendor_name, coalesce(lines, []) AS lines
FROM purchase_order o
JOIN party ON party_key = vendor_key AND party_type = 'VENDOR'
LEFT JOIN (
  SELECT po_key, list(struct_pack(*COLUMNS(* EXCLUDE (po_key, dist_index)))
                      ORDER BY po_line_number NULLS FIRST, po_line_key, dist_index) AS lines
  FROM (
    SELECT po_key, dist_index, po_line_key, po_line_number, item_key,
           trim(description, ' ') AS line_description, unit_cost, line_amount, COLUMNS('^quantity_'),
           gl_account_key, gl_account_number, gl_account_description,
           ((sign(a) * sign(c) * ((abs(a) * 200000000 + abs(c)) // (2 * abs(c))))::DECIMAL(29,0)
            * 0.00000001)::DECIMAL(28,8) AS calculated_quantity_ordered
    FROM (SELECT *, (line_amount * 10000)::HUGEINT AS a,
                 nullif((unit_cost * 10000)::HUGEINT, 0) AS c
          FROM po_line)
    LEFT JOIN order_distributions USING (po_line_key))
  GROUP BY po_key
) USING (po_key)
