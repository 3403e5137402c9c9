SELECT p.event_seq, p.staging_id, p.logged_at AS pushed_at, a.event_seq AS answer_seq,
       a.logged_at AS answered_at, coalesce(a.status, 'UNANSWERED') AS outcome
FROM invoice_event p
LEFT JOIN invoice_event a
       ON a.kind = 'STATUS' AND a.status IN ('IMPORTED', 'IMPORT_FAILED') AND a.staging_id = p.staging_id
      AND a.event_seq > p.event_seq AND a.logged_at BETWEEN p.logged_at AND p.logged_at + INTERVAL 1 HOUR
WHERE p.kind = 'STATUS' AND p.status = 'PUSHED' AND p.staging_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.event_seq ORDER BY a.event_seq) = 1
