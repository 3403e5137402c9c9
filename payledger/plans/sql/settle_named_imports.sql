-- uses: waiting_vouchers, session_counter_results
SELECT staging_id, session_key, result_code, coalesce(invoice_status, 'PUSHED') AS status, failure_message,
       if(invoice_status = 'IMPORTED', 'IMPORT_SUCCEEDED', invoice_status) AS event,
       CASE WHEN result_code IS NOT NULL THEN TIMESTAMP '2025-02-01' END AS event_at,
       CASE WHEN invoice_status = 'IMPORT_FAILED' THEN coalesce(len(log_rows), 0) END AS notice_log_rows
FROM waiting_vouchers w
LEFT JOIN session_counter_results USING (session_key)
LEFT JOIN import_session USING (session_key)
WHERE w.event_seq IS NOT NULL AND w.status = 'PUSHED' AND session_key IS NOT NULL
