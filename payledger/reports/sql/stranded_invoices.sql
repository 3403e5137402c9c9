-- uses: current_invoice_status
SELECT staging_id, company_id, invoice_number, total_amount, c.status, c.session_key,
       coalesce(c.processed_at, created_at) AS stranded_since,
       (DATE '2025-02-01' - stranded_since::DATE)::INT AS age_days
FROM current_invoice_status c JOIN staged_invoice USING (staging_id)
WHERE c.status = 'RUNNING' OR (c.status = 'PUSHED' AND c.session_key IS NULL)
