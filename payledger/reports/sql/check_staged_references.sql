-- uses: staged_line_rows
SELECT staging_id, -1 AS line_index, 'UNKNOWN_VENDOR' AS problem, vendor_key AS bad_key
FROM staged_invoice ANTI JOIN party ON party_key = vendor_key AND party_type = 'VENDOR'
WHERE vendor_key IS NOT NULL
UNION ALL
SELECT staging_id, line_index, 'UNKNOWN_ACCOUNT', gl_account_key
FROM staged_line_rows ANTI JOIN gl_account USING (gl_account_key) WHERE gl_account_key IS NOT NULL
UNION ALL
SELECT staging_id, line_index, 'INACTIVE_ACCOUNT', gl_account_key
FROM staged_line_rows JOIN gl_account USING (gl_account_key) WHERE status IS DISTINCT FROM 1
UNION ALL
SELECT staging_id, line_index, 'UNKNOWN_ORDER_LINE', po_line_key
FROM staged_line_rows ANTI JOIN po_line USING (po_line_key) WHERE po_line_key IS NOT NULL
UNION ALL
SELECT staging_id, line_index, 'OTHER_VENDORS_ORDER', po_line_key
FROM staged_line_rows JOIN staged_invoice s USING (staging_id) JOIN po_line p USING (po_line_key)
JOIN purchase_order o ON o.po_key = p.po_key WHERE o.vendor_key <> s.vendor_key
UNION ALL
SELECT staging_id, line_index, 'UNKNOWN_RECEIPT_LINE', rcvr_line_key
FROM staged_line_rows ANTI JOIN receipt_line USING (rcvr_line_key) WHERE rcvr_line_key IS NOT NULL
UNION ALL
SELECT staging_id, line_index, 'RECEIPT_OF_OTHER_LINE', rcvr_line_key
FROM staged_line_rows l JOIN receipt_line r USING (rcvr_line_key) WHERE l.po_line_key <> r.po_line_key
