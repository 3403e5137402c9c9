-- uses: order_distributions
SELECT voucher_line_key, l.po_line_key, l.unit_cost - p.unit_cost AS price_gap,
       sum(coalesce(l.line_amount, 0)) OVER (PARTITION BY l.po_line_key) AS billed_total,
       round(p.unit_cost * coalesce(received, 0), 4) AS received_value,
       CASE WHEN p.po_line_key IS NULL THEN 'NO_ORDER_LINE' WHEN r.rcvr_line_key IS NULL THEN 'NO_RECEIPT'
            WHEN r.po_line_key IS DISTINCT FROM l.po_line_key THEN 'WRONG_RECEIPT'
            WHEN price_gap IS NULL THEN 'NO_PRICE' WHEN abs(price_gap) > 0.01 THEN 'PRICE'
            WHEN billed_total > received_value + 0.01 THEN 'OVER_BILLED' ELSE 'MATCHED' END AS verdict
FROM voucher_line l
LEFT JOIN po_line p ON p.po_line_key = l.po_line_key
LEFT JOIN receipt_line r ON r.rcvr_line_key = l.rcvr_line_key
LEFT JOIN (SELECT po_line_key, sum(quantity_received) AS received FROM order_distributions GROUP BY 1) d
       ON d.po_line_key = l.po_line_key
WHERE l.po_line_key IS NOT NULL
