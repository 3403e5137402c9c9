SELECT session_key, result_code, result_message, attempt AS attempt_count, busy AS deferred
FROM (SELECT *, result_code IS NOT DISTINCT FROM -20 AS busy,
             row_number() OVER (PARTITION BY session_key ORDER BY attempt, place) AS turn
      FROM (SELECT session_key, generate_subscripts(attempts, 1) AS place,
                   unnest(attempts, max_depth := 2)
            FROM import_session)
      WHERE attempt BETWEEN 1 AND 8)
QUALIFY turn = coalesce(min(turn) FILTER (NOT busy) OVER (PARTITION BY session_key),
                        max(turn) OVER (PARTITION BY session_key))
