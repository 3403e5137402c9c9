SELECT voucher_key,
       CASE WHEN headers = 0 THEN 'NO_HEADER' WHEN line_count = 0 THEN 'NO_LINES'
            WHEN abs(gap) > 0.01 THEN 'OUT_OF_BALANCE' END AS problem,
       line_count, line_total, purchase_amount, gap
FROM (SELECT coalesce(v.voucher_key, l.voucher_key) AS voucher_key, purchase_amount,
             count(v.voucher_key) AS headers, count(voucher_line_key) AS line_count,
             coalesce(sum(line_amount), 0) AS line_total, line_total - coalesce(purchase_amount, 0) AS gap
      FROM voucher v FULL JOIN voucher_line l ON l.voucher_key = v.voucher_key
      GROUP BY 1, 2)
WHERE voucher_key IS NOT NULL AND problem IS NOT NULL
