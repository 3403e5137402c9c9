SELECT rtrim(company_id, ' ') AS company, session_key, coalesce(len(params), 0)::INT AS param_count
FROM import_session
WHERE finished_at IS NOT NULL AND step_key = 2200900 AND rtrim(user_id, ' ') = 'admin'
QUALIFY session_key = max(session_key) OVER (PARTITION BY company)
