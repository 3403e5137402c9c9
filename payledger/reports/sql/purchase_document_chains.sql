WITH RECURSIVE links(a_type, a_key, b_type, b_key) AS (
  SELECT 'RECEIPT', receipt_key, 'ORDER', po_key FROM receipt_line JOIN po_line USING (po_line_key)
  UNION SELECT 'VOUCHER', voucher_key, 'ORDER', po_key FROM voucher_line JOIN po_line USING (po_line_key)
  UNION SELECT 'VOUCHER', voucher_key, 'RECEIPT', receipt_key
        FROM voucher_line JOIN receipt_line USING (rcvr_line_key)
), both_ways AS (
  SELECT * FROM (SELECT * FROM links UNION SELECT b_type, b_key, a_type, a_key FROM links)
  WHERE a_key IS NOT NULL AND b_key IS NOT NULL
), reached(doc_type, doc_key, to_type, to_key) AS (
  SELECT * FROM both_ways
  UNION
  SELECT doc_type, doc_key, b_type, b_key FROM reached JOIN both_ways ON a_type = to_type AND a_key = to_key
)
SELECT doc_type, doc_key, min(to_type) AS chain_type,
       first(to_key ORDER BY to_type, to_key) AS chain_key, count(*) AS chain_size
FROM reached
GROUP BY doc_type, doc_key
