-- uses: staged_with_keys, resolve_invoice_requests
SELECT staging_id, event_seq, status, session_key, line_count, rtrim(tran_no, ' ') AS tran_no,
       rtrim(vendor_id[:12], ' ') AS vendor
FROM staged_with_keys
LEFT JOIN (SELECT staging_id, min(event_seq) AS event_seq FROM resolve_invoice_requests
           WHERE kind = 'IMPORT' GROUP BY staging_id) USING (staging_id)
WHERE event_seq IS NOT NULL OR status IN ('PUSHED', 'IMPORT_FAILED')
