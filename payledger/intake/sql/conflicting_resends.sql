-- uses: intake_invoices, normalize_invoice_headers, normalize_invoice_lines
WITH sent AS (
  SELECT arrival_seq, invoice_date, due_date, currency, total_amount, lines
  FROM normalize_invoice_headers
  LEFT JOIN (SELECT arrival_seq, list(struct_pack(line_amount, gl_account_key, po_line_key)::VARCHAR) AS lines
             FROM normalize_invoice_lines GROUP BY arrival_seq) USING (arrival_seq)
), kept AS (
  SELECT staging_id, invoice_date, due_date, currency, total_amount,
         [struct_pack(line_amount := l.line_amount, gl_account_key := l.gl_account_key,
                      po_line_key := l.po_line_key)::VARCHAR FOR l IN staged_lines] AS lines
  FROM staged_invoice
  UNION ALL
  SELECT staging_id, invoice_date, due_date, currency, total_amount, lines
  FROM sent JOIN intake_invoices USING (arrival_seq)
)
SELECT arrival_seq, existing_staging_id,
       [name FOR name IN [
          if(s.invoice_date IS DISTINCT FROM k.invoice_date, 'invoice_date', NULL),
          if(s.due_date IS DISTINCT FROM k.due_date, 'due_date', NULL),
          if(coalesce(s.currency, 'USD') <> coalesce(k.currency, 'USD'), 'currency', NULL),
          if(s.total_amount IS DISTINCT FROM k.total_amount, 'total_amount', NULL),
          if(list_sort(coalesce(s.lines, [])) <> list_sort(coalesce(k.lines, [])), 'lines', NULL)
        ] IF name IS NOT NULL] AS differences,
       s.total_amount - k.total_amount AS amount_gap
FROM intake_invoices
JOIN sent s USING (arrival_seq)
JOIN kept k ON k.staging_id = existing_staging_id
WHERE len(differences) > 0
