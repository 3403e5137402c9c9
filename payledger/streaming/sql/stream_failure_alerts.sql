SELECT DISTINCT event_seq, staging_id, logged_at, e.status, e.message, s.invoice_number, company_id,
       vendor_id, total_amount
FROM invoice_event e LEFT JOIN staged_invoice s USING (staging_id)
WHERE kind = 'STATUS' AND e.status IN ('STAGING_FAILED', 'IMPORT_FAILED')
