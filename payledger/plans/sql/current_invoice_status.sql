-- uses: stream_invoice_status
SELECT staging_id, coalesce(c.status, s.status) AS status,
       coalesce(c.session_key, s.session_key) AS session_key,
       coalesce(c.voucher_key, s.voucher_key) AS voucher_key, coalesce(c.message, s.message) AS message,
       coalesce(c.processed_at, s.processed_at) AS processed_at,
       (SELECT count(DISTINCT event_seq) FROM invoice_event e
        WHERE kind = 'STATUS' AND e.staging_id = s.staging_id) AS change_count,
       last_event_seq
FROM staged_invoice s LEFT JOIN stream_invoice_status c USING (staging_id)
