-- uses: session_log_rows
SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY entry_count DESC, pattern) AS error_rank
FROM (SELECT coalesce(trim(company_id, ' '), '') AS company_id,
             regexp_replace(regexp_replace(log_comment, '(?s)''.*?''', '?', 'g'), '\d+', '#', 'g') AS pattern,
             count(*) AS entry_count, count(DISTINCT session_key) AS session_count
      FROM session_log_rows JOIN import_session USING (session_key)
      WHERE status = 'Fatal' AND log_comment <> ''
      GROUP BY 1, 2)
