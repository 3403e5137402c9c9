-- uses: invoice_log_rows
SELECT *
FROM invoice_log_rows
WHERE staging_id IN (SELECT staging_id FROM staged_invoice WHERE status IN ('PUSHED', 'IMPORT_FAILED'))
