SELECT session_key, generate_subscripts(log_rows, 1) AS place, unnest(log_rows, max_depth := 2)
FROM import_session
