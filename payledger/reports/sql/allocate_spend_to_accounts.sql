-- uses: order_distributions
-- Amounts and quantities are in ten-thousandths, so that the division is exact.
SELECT voucher_line_key, coalesce(dist_index, -1) AS dist_index, gl_account_key,
       ((reached - lag(reached, 1, 0) OVER (PARTITION BY voucher_line_key ORDER BY dist_index))
         ::DECIMAL(30,0) * 0.0001)::DECIMAL(19,4) AS allocated_amount
FROM (SELECT *, coalesce(sign(amount) * ((2 * abs(amount) * so_far + whole) // (2 * whole)),
                         amount) AS reached
      FROM (SELECT voucher_line_key, po_line_key, (coalesce(line_amount, 0) * 10000)::HUGEINT AS amount
            FROM voucher_line)
      LEFT JOIN (SELECT po_line_key, dist_index, gl_account_key,
                        sum(units) OVER (PARTITION BY po_line_key ORDER BY dist_index) AS so_far,
                        sum(units) OVER (PARTITION BY po_line_key) AS whole
                 FROM (SELECT *, (quantity_ordered * 10000)::HUGEINT AS units FROM order_distributions)
                 WHERE units > 0) USING (po_line_key))
