-- uses: intake_invoices, normalize_invoice_headers, reconcile_invoice_totals
SELECT staging_id, arrival_seq, invoice_number, vendor_key, vendor_id, export_date, 'READY' AS status,
       received_at AS created_at, line_count,
       (sum(line_count) OVER (ORDER BY staging_id) - line_count + 1)::BIGINT AS first_line_id,
       (sum(line_count) OVER (ORDER BY staging_id))::BIGINT AS last_line_id
FROM intake_invoices
JOIN normalize_invoice_headers USING (arrival_seq)
JOIN reconcile_invoice_totals USING (arrival_seq)
JOIN invoice_arrival USING (arrival_seq)
WHERE verdict = 'STAGED'
