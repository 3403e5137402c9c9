-- uses: session_log_rows
SELECT session_key, coalesce(counters.failed > 0 OR counters.return_value <> 0, false) AS failed,
       if(failed, coalesce(counters.return_value, -10), 1) AS result_code,
       if(result_code = 1, 'IMPORTED', 'IMPORT_FAILED') AS invoice_status,
       CASE WHEN failed THEN if(trim(opening, ' ') <> '', opening, 'Import failed.') END AS failure_message
FROM import_session
LEFT JOIN (SELECT session_key, first(log_comment[:4000] ORDER BY entry_no NULLS FIRST, place) AS opening
           FROM session_log_rows GROUP BY session_key) USING (session_key)
WHERE counters IS NOT NULL
