-- uses: staged_line_rows
SELECT rcvr_line_key, receipt_key, r.vendor_key, r.po_line_key,
       (DATE '2025-01-01' - tran_date::DATE)::INT AS age_days, count(DISTINCT staging_id) AS staged_count,
       max(staging_id) AS latest_staging_id, arg_max(status, staging_id) AS latest_status
FROM receipt_line r
ANTI JOIN voucher_line USING (rcvr_line_key)
LEFT JOIN staged_line_rows USING (rcvr_line_key)
LEFT JOIN staged_invoice USING (staging_id)
GROUP BY 1, 2, 3, 4, 5
