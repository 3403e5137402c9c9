-- uses: import_queue, group_import_batches, open_import_sessions, push_eligibility
SELECT staging_id, batch_no, session_key, if(reason IS NULL, 'PUSHED', 'STAGING_FAILED') AS status,
       reason, resumed, if(reason IS NULL AND NOT resumed, line_count, 0) AS detail_count
FROM (SELECT q.staging_id, b.batch_no, coalesce(b.resume_session_key, s.session_key) AS session_key,
             CASE WHEN b.batch_no IS NULL THEN 'BLANK_COMPANY'
                  WHEN q.status = 'READY' THEN e.reason END AS reason,
             b.resume_session_key IS NOT NULL AS resumed, line_count
      FROM import_queue q
      JOIN push_eligibility e USING (staging_id)
      LEFT JOIN group_import_batches b ON b.company_id = company AND batch_date = post_date
            AND b.resume_session_key IS NOT DISTINCT FROM q.resume_session_key
      LEFT JOIN open_import_sessions s ON s.batch_no = b.batch_no)
