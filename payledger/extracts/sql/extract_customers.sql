SELECT row_number() OVER (ORDER BY party_name NULLS FIRST, party_id NULLS FIRST, party_key) AS position,
       party_key AS customer_key,
       trim(regexp_replace(party_id, '[\r\n]', '', 'g'), ' ') AS customer_id,
       trim(regexp_replace(party_name, '[\r\n]', ' ', 'g'), ' ') AS customer_name,
       trim(company_id, ' ') AS company_id, updated_at
FROM party
WHERE party_type = 'CUSTOMER'
