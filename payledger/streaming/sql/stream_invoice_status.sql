-- arg_max passes over rows whose value is null.
SELECT staging_id, arg_max(status, event_seq) AS status, arg_max(session_key, event_seq) AS session_key,
       arg_max(voucher_key, event_seq) AS voucher_key, arg_max(message, event_seq) AS message,
       arg_max(processed_at, event_seq) AS processed_at, max(event_seq) AS last_event_seq
FROM invoice_event
WHERE kind = 'STATUS' AND staging_id IS NOT NULL
GROUP BY staging_id
