WITH bills AS (SELECT *, lower(regexp_replace(tran_no, '[^[:alnum:]]', '', 'g')) AS number FROM voucher)
SELECT a.voucher_key AS first_key, b.voucher_key AS second_key, vendor_key, tran_amount,
       abs(a.tran_date::DATE - b.tran_date::DATE)::INT AS days_apart,
       coalesce(a.number = b.number AND a.number <> '', false) AS same_number
FROM bills a JOIN bills b USING (vendor_key, tran_amount)
WHERE a.voucher_key < b.voucher_key AND tran_amount > 0 AND days_apart <= 14
