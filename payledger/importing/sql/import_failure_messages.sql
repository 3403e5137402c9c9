-- uses: invoice_log_messages
SELECT m.* FROM invoice_log_messages m JOIN staged_invoice USING (staging_id) WHERE status = 'IMPORT_FAILED'
