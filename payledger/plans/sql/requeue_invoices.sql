SELECT event_seq, r.staging_id,
       CASE WHEN coalesce(r.staging_id, 0) <= 0 THEN 'INVALID_ID'
            WHEN s.staging_id IS NULL THEN 'NOT_FOUND' ELSE 'REQUEUED' END AS outcome,
       CASE WHEN outcome = 'REQUEUED' THEN if(turn = 1, s.status, 'READY') END AS previous_status,
       s.invoice_number, vendor_id, company_id
FROM (SELECT DISTINCT event_seq, staging_id,
             dense_rank() OVER (PARTITION BY staging_id ORDER BY event_seq) AS turn
      FROM invoice_event WHERE kind = 'REQUEUE') r
LEFT JOIN staged_invoice s ON s.staging_id = r.staging_id AND s.staging_id > 0
