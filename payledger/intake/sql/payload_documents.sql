SELECT *, json_type(doc, '$.lines') IS NOT DISTINCT FROM 'ARRAY' AS has_lines
FROM (SELECT arrival_seq, received_at,
             CASE WHEN json_type(j) = 'ARRAY' AND json_array_length(j) = 1
                  THEN json_extract(j, '$[0]') ELSE j END AS doc
      FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM invoice_arrival))
WHERE json_type(doc) = 'OBJECT'
