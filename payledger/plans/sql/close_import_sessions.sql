-- uses: session_counter_results
SELECT session_key, TIMESTAMP '2025-02-01' AS finished_at, failed, result_code, invoice_status,
       failure_message
FROM session_counter_results JOIN import_session s USING (session_key)
WHERE s.finished_at IS NULL
