-- uses: group_import_batches
SELECT session_key, NULL::BIGINT AS batch_no, company_id, process_mode, process_no, session_type,
       step_key, user_id, started_at, finished_at, coalesce(len(params), 0)::INT AS param_count
FROM import_session
UNION ALL
SELECT (SELECT coalesce(max(session_key), 0) FROM import_session) + row_number() OVER (ORDER BY batch_no),
       batch_no, company_id, 1, 0, 0, 2200900, 'admin', TIMESTAMP '2025-02-01', NULL, 0
FROM group_import_batches
WHERE resume_session_key IS NULL
