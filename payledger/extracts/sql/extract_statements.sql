SELECT row_number() OVER (ORDER BY party_id NULLS FIRST, tran_date DESC NULLS LAST,
                                   invoice_key) AS position,
       customer_key, party_id AS customer_id, party_name AS customer_name, invoice_key,
       tran_id AS invoice_number, tran_date AS invoice_date, due_date, tran_amount AS invoice_amount,
       balance, status AS status_code, i.updated_at
FROM ar_invoice i JOIN party ON party_key = customer_key AND party_type = 'CUSTOMER'
WHERE balance <> 0
