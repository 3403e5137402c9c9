SELECT from_status, to_status,
       to_status = 'READY' OR from_status || '>' || to_status IN (
         'READY>RUNNING', 'READY>STAGING_FAILED', 'RUNNING>PUSHED', 'RUNNING>STAGING_FAILED',
         'PUSHED>PUSHED', 'PUSHED>IMPORTED', 'PUSHED>IMPORT_FAILED', 'PUSHED>STAGING_FAILED') AS allowed,
       count(*) AS move_count, count(DISTINCT staging_id) AS invoice_count,
       list(micros ORDER BY micros)[(count(*) + 1) // 2] AS median_micros, max(micros) AS max_micros
FROM (SELECT staging_id, lag(status) OVER history AS from_status, status AS to_status,
             epoch_us(logged_at) - epoch_us(lag(logged_at) OVER history) AS micros
      FROM (SELECT DISTINCT * FROM invoice_event
            WHERE kind = 'STATUS' AND staging_id IS NOT NULL AND status IS NOT NULL)
      WINDOW history AS (PARTITION BY staging_id ORDER BY event_seq))
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
