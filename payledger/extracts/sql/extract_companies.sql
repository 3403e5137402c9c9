SELECT row_number() OVER (ORDER BY party_id NULLS FIRST, party_key) AS position,
       trim(party_id, ' ') AS company_id, trim(party_name, ' ') AS company_name
FROM party
WHERE party_type = 'COMPANY'
