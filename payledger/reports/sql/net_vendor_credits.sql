SELECT voucher_key, vendor_key, balance,
       (least(credit, owed) - least(credit, owed - balance))::DECIMAL(19,4) AS credit_applied,
       (balance - credit_applied)::DECIMAL(19,4) AS amount_to_pay
FROM (SELECT *, -sum(least(balance, 0)) OVER (PARTITION BY vendor_key) AS credit,
             sum(greatest(balance, 0))
               OVER (PARTITION BY vendor_key ORDER BY due_date NULLS LAST, voucher_key) AS owed
      FROM voucher WHERE vendor_key IS NOT NULL)
WHERE balance > 0
