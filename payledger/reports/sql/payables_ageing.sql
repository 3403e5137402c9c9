SELECT coalesce(trim(v.company_id, ' '), '') AS company_id, vendor_key,
       trim(party_name, ' ') AS vendor_name, count(*) AS invoice_count,
       sum(if(late <= 0, balance, 0)) AS not_due,
       sum(if(late > 0 AND late <= 30, balance, 0)) AS days_1_30,
       sum(if(late > 30 AND late <= 60, balance, 0)) AS days_31_60,
       sum(if(late > 60 AND late <= 90, balance, 0)) AS days_61_90,
       sum(if(late > 90, balance, 0)) AS days_over_90, sum(if(late IS NULL, balance, 0)) AS undated,
       sum(balance) AS total_balance
FROM (SELECT *, DATE '2025-01-01' - due_date::DATE AS late FROM voucher WHERE balance <> 0) v
JOIN party ON party_key = vendor_key AND party_type = 'VENDOR'
GROUP BY 1, 2, 3
