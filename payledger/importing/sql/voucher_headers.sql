-- uses: staged_with_keys
SELECT staging_id, tran_no, voucher_no, 'IN' AS tran_type_id, vendor_id[:12] AS vendor_id,
       coalesce(currency[:3], 'USD') AS currency, coalesce(memo[:50], '') AS tran_comment,
       invoice_date AS tran_date, invoice_date AS receipt_date, due_date, post_date,
       amount AS purchase_amount, amount AS tran_amount, amount AS home_amount,
       0 AS process_status, amount IS NULL AS overflow
FROM (SELECT *, TRY_CAST(round(total_amount, 2) AS DECIMAL(15,2)) AS amount FROM staged_with_keys)
