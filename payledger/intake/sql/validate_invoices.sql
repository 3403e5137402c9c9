-- uses: payload_values, normalize_invoice_headers, normalize_invoice_lines, reconcile_invoice_totals
SELECT arrival_seq,
       (row_number() OVER (PARTITION BY arrival_seq ORDER BY part, line_index, rule))::INT AS error_no,
       code, line_index, message
FROM (
  SELECT arrival_seq, 1 AS part, NULL::INT AS line_index, rule, code, message
  FROM normalize_invoice_headers
  JOIN (SELECT arrival_seq, v FROM payload_values WHERE line_index < 0) USING (arrival_seq)
  LEFT JOIN (SELECT arrival_seq, line_count FROM reconcile_invoice_totals) USING (arrival_seq),
  LATERAL (VALUES
    (1, 'INVOICE_TYPE', invoice_type NOT IN ('PO_MATCHED', 'TWO_WAY'), 'The invoice type is not known.'),
    (2, 'INVOICE_NUMBER', coalesce(v['invoiceNumber'].raw, '') = '', 'The invoice has no number.'),
    (3, 'VENDOR', v['vendorKey'].raw IS NULL AND coalesce(v['vendorId'].raw, '') = '',
     'No vendor is named.'),
    (4, 'INVOICE_DATE', coalesce(v['invoiceDate'].raw, '') = '', 'The invoice has no date.'),
    (5, 'EXPORT_DATE', export_date IS NULL, 'The export date is not a day written YYYY-MM-DD.'),
    (6, 'DUE_DATE', coalesce(v['dueDate'].raw, '') = '', 'The invoice has no due date.'),
    (7, 'TOTAL_AMOUNT', v['totalAmount'].raw IS NULL, 'The invoice has no total.'),
    (8, 'LINES', coalesce(line_count, 0) = 0, 'The invoice has no list of lines.')
  ) rules(rule, code, broken, message)
  WHERE broken
  UNION ALL
  SELECT arrival_seq, 2, line_index, rule, code,
         coalesce('The line has no ' || field || '.', 'The line type is not known.')
  FROM normalize_invoice_lines
  JOIN payload_values USING (arrival_seq, line_index)
  JOIN normalize_invoice_headers USING (arrival_seq),
  (VALUES (1, 'LINE_TYPE', NULL), (2, 'LINE_AMOUNT', 'lineAmount'), (3, 'GL_ACCOUNT_KEY', 'glAccountKey'),
          (4, 'QUANTITY', 'quantity'), (5, 'UNIT_COST', 'unitCost'), (6, 'RCVR_LINE_KEY', 'rcvrLineKey'),
          (7, 'PO_LINE_KEY', 'poLineKey')) rules(rule, code, field)
  WHERE CASE WHEN rule = 1 THEN line_type NOT IN ('PO_MATCHED', 'ADDITIONAL_CHARGE')
             WHEN rule <= 3 OR (line_type = 'PO_MATCHED' AND invoice_type = 'PO_MATCHED')
             THEN v[field].raw IS NULL END
  UNION ALL
  SELECT arrival_seq, 3, NULL, 1, 'TOTAL_MISMATCH',
         concat('The lines add up to ', line_total, ', but the total is ', total_amount, '.')
  FROM reconcile_invoice_totals
  WHERE mismatch)
