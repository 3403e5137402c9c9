-- uses: waiting_vouchers, reuse_import_sessions
SELECT w.staging_id, line_index, coalesce(c.session_key, w.session_key) AS session_key,
       (c.session_key IS NULL AND status = 'IMPORT_FAILED')::INT AS process_status,
       c.session_key IS NOT NULL AS assigned
FROM (SELECT *, unnest(range(-1, line_count))::INT AS line_index FROM waiting_vouchers) w
LEFT JOIN (SELECT r.session_key, tran_no, vendor
           FROM reuse_import_sessions r JOIN waiting_vouchers USING (staging_id)) c
       ON c.tran_no = w.tran_no AND (line_index >= 0 OR c.vendor = w.vendor)
