SELECT po_line_key, vendor_key, item_key, tran_date AS order_date, unit_cost,
       lag(tran_date) OVER history AS previous_date, lag(unit_cost) OVER history AS previous_cost,
       unit_cost::DOUBLE / previous_cost::DOUBLE AS change_ratio
FROM po_line JOIN purchase_order USING (po_key)
WHERE item_key IS NOT NULL AND unit_cost > 0 AND vendor_key IS NOT NULL AND tran_date IS NOT NULL
WINDOW history AS (PARTITION BY vendor_key, item_key ORDER BY tran_date, po_line_key)
QUALIFY unit_cost <> previous_cost
