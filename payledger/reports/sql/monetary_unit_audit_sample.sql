SELECT voucher_key, home_amount, cumulative_amount,
       ((floor(cumulative_amount)::HUGEINT + 25000) // 50000
        - (floor(cumulative_amount - home_amount)::HUGEINT + 25000) // 50000)::BIGINT AS hit_count
FROM (SELECT *, sum(home_amount) OVER (ORDER BY voucher_key) AS cumulative_amount
      FROM voucher WHERE home_amount > 0)
WHERE hit_count > 0
