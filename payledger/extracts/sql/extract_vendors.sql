SELECT row_number() OVER (ORDER BY party_name NULLS FIRST, party_id NULLS FIRST, party_key) AS position,
       party_key AS vendor_key, trim(party_id, ' ') AS vendor_id,
       trim(party_name, ' ') AS vendor_name, trim(company_id, ' ') AS company_id, updated_at
FROM party
WHERE party_type = 'VENDOR' AND updated_at >= TIMESTAMP '2024-01-01'
