-- uses: staged_with_keys
WITH existing AS (
  SELECT rtrim(party_id, ' ') AS company_id, setup.*, false AS inserted
  FROM party WHERE party_type = 'COMPANY' AND setup IS NOT NULL
)
SELECT * FROM existing
UNION ALL
SELECT company, 0, NULL, 'Any', true
FROM (SELECT company FROM staged_with_keys WHERE status = 'READY' AND company IS NOT NULL
      EXCEPT SELECT company_id FROM existing)
