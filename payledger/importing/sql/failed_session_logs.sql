-- uses: session_log_rows
SELECT session_key,
       (row_number() OVER (PARTITION BY session_key ORDER BY entry_no NULLS FIRST, place))::INT AS position,
       * EXCLUDE (session_key, place)
FROM session_log_rows
WHERE session_key IN (SELECT session_key FROM staged_invoice WHERE status = 'IMPORT_FAILED')
