-- uses: import_prepare, import_reconcile
SELECT staging_id, p.status IS NOT NULL AS queued, coalesce(r.status, p.status, s.status) AS status,
       coalesce(p.session_key, s.session_key) AS session_key,
       coalesce(r.voucher_key, s.voucher_key) AS voucher_key,
       if(queued, TIMESTAMP '2025-02-01', processed_at) AS processed_at
FROM staged_invoice s
LEFT JOIN import_prepare p USING (staging_id)
LEFT JOIN import_reconcile r USING (staging_id)
