-- uses: import_preflight, push_eligibility, single_import_sessions
-- The ledger cannot have answered a session that this run opens or reopens.
SELECT *, if(result_code IS NULL, 'PUSHED', 'IMPORT_FAILED') AS status
FROM (SELECT staging_id, session_key,
             CASE WHEN NOT eligible THEN -999 WHEN code <> 0 THEN code END AS result_code
      FROM import_preflight
      JOIN push_eligibility USING (staging_id)
      LEFT JOIN (SELECT * FROM single_import_sessions WHERE pushable_only) USING (staging_id))
