-- uses: import_queue
SELECT company AS company_id, post_date AS batch_date,
       count(*) FILTER (status = 'READY') AS ready_count,
       count(*) FILTER (status = 'PUSHED') AS pushed_count,
       count(DISTINCT session_key) FILTER (status = 'PUSHED') AS session_count,
       CASE WHEN ready_count > 0 AND pushed_count > 0 THEN 'MIXED' WHEN ready_count > 0 THEN 'NEW'
            WHEN session_count > 1 THEN 'MULTIPLE_SESSIONS' ELSE 'RESUMED' END AS label
FROM import_queue
WHERE company IS NOT NULL
GROUP BY company, post_date
