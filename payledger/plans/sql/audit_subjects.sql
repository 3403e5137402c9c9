-- uses: intake_invoices, import_reconcile
-- The audit trail without its free-form detail.
SELECT CASE verdict WHEN 'STAGED' THEN 'INVOICE_STAGED' WHEN 'DUPLICATE' THEN 'DUPLICATE_INVOICE_REJECTED'
            WHEN 'INVALID' THEN 'INVOICE_VALIDATION_FAILED' WHEN 'UNSTORABLE' THEN 'INVOICE_RECEIVE_FAILED'
            ELSE 'INVOICE_PAYLOAD_REJECTED' END AS event,
       arrival_seq AS subject_id, received_at AS event_at
FROM intake_invoices JOIN invoice_arrival USING (arrival_seq)
UNION
SELECT 'COMPANY_BATCH_INVOICE_IMPORT_FAILED', staging_id, TIMESTAMP '2025-02-01'
FROM import_reconcile
WHERE status = 'IMPORT_FAILED'
UNION
SELECT if(result_code = -20, 'COMPANY_BATCH_DEFERRED', 'COMPANY_BATCH_COMPLETED'), session_key,
       TIMESTAMP '2025-02-01'
FROM import_reconcile
