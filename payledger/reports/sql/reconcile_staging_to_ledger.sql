-- uses: staged_postings, unstaged_postings
SELECT staging_id, status, count(p.voucher_key) AS match_count, max(p.voucher_key) AS voucher_key,
       first(tran_amount ORDER BY p.voucher_key DESC) - total_amount AS amount_gap,
       CASE WHEN status <> 'IMPORTED' THEN if(match_count > 0, 'POSTED_UNCONFIRMED', 'OUTSTANDING')
            WHEN match_count = 0 THEN 'NOT_POSTED' WHEN match_count > 1 THEN 'POSTED_TWICE'
            WHEN abs(amount_gap) <= 0.01 THEN 'AGREED' ELSE 'AMOUNT_DIFFERS' END AS finding
FROM staged_invoice LEFT JOIN staged_postings p USING (staging_id)
GROUP BY staging_id, status, total_amount
UNION ALL
SELECT NULL, NULL, 0, voucher_key, NULL, 'NOT_STAGED' FROM unstaged_postings
