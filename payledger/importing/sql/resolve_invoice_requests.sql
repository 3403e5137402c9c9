SELECT event_seq, kind,
       CASE WHEN NOT by_id AND coalesce(r.invoice_number, '') = '' THEN 'NO_IDENTIFIER'
            WHEN s.staging_id IS NULL THEN 'NOT_FOUND'
            WHEN by_id THEN 'BY_ID' ELSE 'BY_NUMBER' END AS resolution,
       s.staging_id, s.invoice_number, s.status
FROM (SELECT *, if(by_id, staging_id, (SELECT max(n.staging_id) FROM staged_invoice n
                                       WHERE rtrim(n.invoice_number, ' ') = number)) AS target
      FROM (SELECT DISTINCT *, coalesce(staging_id, 0) <> 0 AS by_id,
                   nullif(regexp_replace(invoice_number, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$',
                                         '', 'g'), '') AS number
            FROM invoice_event WHERE kind IN ('PUSH', 'IMPORT'))) r
LEFT JOIN staged_invoice s ON s.staging_id = target
