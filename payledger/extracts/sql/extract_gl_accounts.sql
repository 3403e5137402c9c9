-- uses: current_account_versions
SELECT row_number() OVER (ORDER BY a.company_id NULLS FIRST, a.gl_account_number NULLS FIRST,
                                   gl_account_key) AS position,
       gl_account_key, trim(a.company_id, ' ') AS company_id,
       trim(a.gl_account_number, ' ') AS gl_account_number,
       trim(description, ' ') AS gl_account_description, status, updated_at,
       count(*) OVER () AS total_count
FROM current_account_versions a
WHERE status = 1
