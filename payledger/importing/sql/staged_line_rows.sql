SELECT staging_id, generate_subscripts(staged_lines, 1)::INT - 1 AS line_index,
       unnest(staged_lines, max_depth := 2)
FROM staged_invoice
