SELECT invoice_key, customer_key, row_number() OVER by_date AS line_no, balance,
       sum(balance) OVER by_date AS running_balance,
       sum(balance) OVER (PARTITION BY customer_key) AS customer_balance,
       CASE WHEN due_date IS NOT NULL
            THEN greatest(DATE '2025-01-01' - due_date::DATE, 0)::INT END AS days_overdue
FROM ar_invoice JOIN party ON party_key = customer_key AND party_type = 'CUSTOMER'
WHERE balance <> 0
WINDOW by_date AS (PARTITION BY customer_key ORDER BY tran_date NULLS FIRST, invoice_key)
