-- uses: vendor_spellings
-- Every true pair, against which the recall of the hashed search is measured.
WITH pieces AS (
  SELECT *, count(*) OVER (PARTITION BY vendor_key) AS size
  FROM (SELECT DISTINCT vendor_key, substr(name, unnest(range(1, length(name) - 1)), 3) AS piece
        FROM vendor_spellings)
)
SELECT a.vendor_key AS first_key, b.vendor_key AS second_key,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.vendor_key < b.vendor_key
GROUP BY a.vendor_key, b.vendor_key, a.size, b.size
HAVING similarity >= 0.8
