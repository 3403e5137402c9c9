-- uses: resolve_invoice_requests, push_eligibility, staged_with_keys
SELECT event_seq, r.staging_id, outcome, tran_no, voucher_no, line_count AS detail_count
FROM (SELECT event_seq, staging_id,
             CASE WHEN staging_id IS NULL THEN resolution WHEN NOT eligible THEN reason
                  WHEN row_number() OVER (PARTITION BY staging_id ORDER BY event_seq) > 1
                  THEN 'ALREADY_PUSHED' ELSE 'PUSHED' END AS outcome
      FROM resolve_invoice_requests LEFT JOIN push_eligibility USING (staging_id)
      WHERE kind = 'PUSH') r
LEFT JOIN staged_with_keys s ON s.staging_id = if(outcome = 'PUSHED', r.staging_id, NULL)
