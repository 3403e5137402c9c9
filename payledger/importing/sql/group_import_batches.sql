-- uses: import_queue
SELECT row_number() OVER (ORDER BY min(position)) AS batch_no, company AS company_id,
       post_date AS batch_date, resume_session_key, count(*) AS invoice_count,
       arg_min(staging_id, position) AS first_staging_id
FROM import_queue
WHERE company IS NOT NULL
GROUP BY company, post_date, resume_session_key
