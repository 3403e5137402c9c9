-- uses: payload_fields
SELECT if(line_index < 0, 'HEADER', 'LINE') AS level, field,
       CASE WHEN kind = 'VARCHAR' THEN 'STRING'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER' ELSE kind END AS json_kind,
       wanted IS NOT NULL AS known, count(*) AS occurrences,
       count(DISTINCT arrival_seq) AS arrival_count, min(arrival_seq) AS first_arrival_seq
FROM payload_fields
GROUP BY ALL
