SELECT vendor_key, spend, row_number() OVER ranked AS spend_rank,
       sum(spend) OVER ranked AS cumulative_spend,
       cumulative_spend::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (cumulative_spend - spend) * 5 < overall * 4 THEN 'A'
            WHEN (cumulative_spend - spend) * 20 < overall * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT vendor_key, sum(home_amount) AS spend, sum(sum(home_amount)) OVER () AS overall
      FROM voucher WHERE vendor_key IS NOT NULL GROUP BY vendor_key HAVING spend > 0)
WINDOW ranked AS (ORDER BY spend DESC, vendor_key)
