-- uses: staged_with_keys, invoice_log_rows
SELECT staging_id, coalesce(n, 0) AS log_row_count,
       coalesce(comments, concat('The ledger did not consume the staged rows. SessionKey=', session_key,
                                 '; TranNo=', tran_no, '; VouchNo=', voucher_no)) AS failure_message
FROM staged_with_keys
LEFT JOIN (SELECT staging_id, count(*) AS n,
                  coalesce(string_agg(nullif(log_comment, ''), ' | ' ORDER BY match_no), '') AS comments
           FROM invoice_log_rows GROUP BY staging_id) USING (staging_id)
