-- uses: import_preflight, push_eligibility, staged_with_keys, reusable_sessions
-- Sessions handed out twice over: among all cleared invoices, and among the pushable ones only.
SELECT pushable_only, staging_id, i.company AS company_id,
       coalesce(s.session_key, (SELECT coalesce(max(session_key), 0) FROM import_session)
                + row_number() OVER (PARTITION BY pushable_only, s.session_key
                                     ORDER BY event_seq)) AS session_key,
       s.session_key IS NOT NULL AS reused, coalesce(param_count, 0) AS cleared_params
FROM (SELECT pushable_only, staging_id, company, event_seq,
             row_number() OVER (PARTITION BY pushable_only, company ORDER BY event_seq) AS turn
      FROM import_preflight
      JOIN staged_with_keys USING (staging_id)
      JOIN push_eligibility USING (staging_id), (VALUES (false), (true)) among(pushable_only)
      WHERE code = 0 AND (eligible OR NOT pushable_only)) i
LEFT JOIN reusable_sessions s ON s.company = if(turn = 1, i.company, NULL)
