-- uses: staged_with_keys
SELECT row_number() OVER (ORDER BY company_id NULLS FIRST, created_at, staging_id) AS position, *,
       if(status = 'PUSHED', session_key, NULL) AS resume_session_key
FROM staged_with_keys
WHERE status = 'READY' OR (status = 'PUSHED' AND session_key IS NOT NULL)
