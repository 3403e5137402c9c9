-- uses: group_import_batches, import_prepare, import_reconcile
SELECT batch_no, company_id, p.session_key, invoice_count,
       count(*) FILTER (NOT resumed AND p.status = 'PUSHED') AS pushed_count,
       count(*) FILTER (resumed) AS resumed_count,
       count(*) FILTER (r.status = 'IMPORTED') AS imported_count,
       count(*) FILTER (p.status = 'STAGING_FAILED' OR r.status = 'IMPORT_FAILED') AS failed_count,
       count(*) FILTER (r.status = 'PUSHED') AS deferred_count,
       CASE WHEN resumed THEN any_value(r.result_code) WHEN pushed_count = 0 THEN -1 END AS result_code
FROM group_import_batches
JOIN import_prepare p USING (batch_no)
LEFT JOIN import_reconcile r USING (staging_id)
GROUP BY batch_no, company_id, p.session_key, invoice_count, resumed
