-- uses: order_distributions
-- The quotient is rounded in whole numbers, because DuckDB divides decimals as doubles.
SELECT voucher_key, dist_index, voucher_line_key, seq_no AS line_number, po_line_key, rcvr_line_key,
       item_key, trim(description, ' ') AS description,
       trim(extended_comment, ' ') AS extended_comment, unit_cost, unit_cost_exact, unit_meas_key,
       line_amount, s_tax_class_key, match_status, return_type,
       trim(target_company_id, ' ') AS target_company_id, COLUMNS('^quantity_'),
       gl_account_key, gl_account_number, gl_account_description,
       ((sign(a) * sign(c) * ((abs(a) * 200000000 + abs(c)) // (2 * abs(c))))::DECIMAL(29,0)
        * 0.00000001)::DECIMAL(28,8) AS calculated_invoice_quantity
FROM (SELECT *, (line_amount * 10000)::HUGEINT AS a, nullif((unit_cost * 10000)::HUGEINT, 0) AS c
      FROM voucher_line)
LEFT JOIN order_distributions USING (po_line_key)
