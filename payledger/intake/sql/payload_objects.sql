-- uses: payload_documents
SELECT arrival_seq, -1 AS line_index, doc AS item FROM payload_documents
UNION ALL
SELECT arrival_seq, generate_subscripts(items, 1)::INT - 1, unnest(items)
FROM (SELECT arrival_seq, json_extract(doc, '$.lines[*]') AS items
      FROM payload_documents WHERE has_lines)
