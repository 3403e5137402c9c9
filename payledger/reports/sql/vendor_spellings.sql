SELECT party_key AS vendor_key,
       nullif(regexp_replace(lower(party_id), '[^\pL\p{Nd}]', '', 'g'), '') AS id,
       nullif(regexp_replace(lower(party_name), '[^\pL\p{Nd}]', '', 'g'), '') AS name
FROM party
WHERE party_type = 'VENDOR'
