-- uses: order_distributions
SELECT coalesce(trim(company_id, ' '), '') AS company_id,
       coalesce(d.gl_account_number, '') AS gl_account_number, count(*) AS dist_count,
       sum(round(coalesce(quantity_open_to_receive * unit_cost, 0), 4)) AS committed_amount,
       sum(round(greatest(coalesce(quantity_received, 0) - coalesce(quantity_returned_for_credit, 0)
                          - coalesce(quantity_invoiced, 0), 0) * coalesce(unit_cost, 0), 4)) AS accrued_amount
FROM order_distributions d JOIN po_line USING (po_line_key) LEFT JOIN gl_account USING (gl_account_key)
GROUP BY 1, 2
