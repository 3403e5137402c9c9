WITH changes AS (
  SELECT * FROM invoice_event WHERE kind = 'STATUS' AND staging_id IS NOT NULL AND status IS NOT NULL
), calendar AS (
  SELECT unnest(generate_series(DATE '2024-04-01', DATE '2025-01-31', INTERVAL 1 DAY))::DATE AS backlog_date
), standing AS (
  SELECT backlog_date, staging_id, arg_max(status, event_seq) AS status
  FROM calendar JOIN changes ON logged_at::DATE <= backlog_date GROUP BY 1, 2
)
SELECT backlog_date, status, count(staging_id) AS invoice_count
FROM (SELECT * FROM calendar, (SELECT DISTINCT status FROM changes))
LEFT JOIN standing USING (backlog_date, status)
GROUP BY 1, 2
