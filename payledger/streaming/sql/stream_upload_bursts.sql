-- uses: normalize_invoice_headers
SELECT company_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS arrival_count
FROM (SELECT *, count(*) FILTER (received_at > before + INTERVAL 5 MINUTE)
                  OVER (PARTITION BY company_id ORDER BY received_at) AS burst
      FROM (SELECT upper(h.company_id) AS company_id, received_at,
                   lag(received_at) OVER (PARTITION BY upper(h.company_id) ORDER BY received_at) AS before
            FROM invoice_arrival JOIN normalize_invoice_headers h USING (arrival_seq)
            WHERE h.company_id IS NOT NULL))
GROUP BY company_id, burst
