-- uses: extract_purchase_orders
SELECT * EXCLUDE (line), line.*
FROM (SELECT row_number() OVER (ORDER BY document, place) AS position, * EXCLUDE (document, place)
      FROM (SELECT position AS document, * EXCLUDE (position, lines),
                   generate_subscripts(lines, 1) AS place, unnest(lines) AS line
            FROM extract_purchase_orders))
