-- uses: import_queue, resolve_import_attempts, verify_vouchers, invoice_log_messages
SELECT staging_id, session_key, result_code, coalesce(attempt_count, 0) AS attempt_count, status,
       if(status = 'IMPORTED', source, NULL) AS source,
       if(status = 'IMPORTED', voucher_key, NULL) AS voucher_key,
       if(status = 'IMPORT_FAILED', failure_message, NULL) AS failure_message
FROM (SELECT *, CASE WHEN result_code = -20 THEN 'PUSHED' WHEN source IS NULL THEN 'IMPORT_FAILED'
                     ELSE 'IMPORTED' END AS status
      FROM (SELECT staging_id, session_key FROM import_queue
            WHERE status = 'PUSHED' AND company IS NOT NULL)
      JOIN verify_vouchers USING (staging_id)
      JOIN invoice_log_messages USING (staging_id)
      LEFT JOIN resolve_import_attempts USING (session_key))
