SELECT d.*, trim(a.gl_account_number, ' ') AS gl_account_number,
       trim(a.description, ' ') AS gl_account_description
FROM (SELECT po_line_key, generate_subscripts(dists, 1)::INT - 1 AS dist_index,
             unnest(dists, max_depth := 2)
      FROM po_line) d
LEFT JOIN gl_account a USING (gl_account_key)
