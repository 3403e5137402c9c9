WITH bought AS (
  SELECT vendor_key, date_diff('month', DATE '2023-01-01', tran_date::DATE) AS month_no,
         coalesce(sum(home_amount), 0) AS spend
  FROM voucher WHERE vendor_key IS NOT NULL AND year(tran_date) IN (2023, 2024) GROUP BY ALL
), fitted AS (
  SELECT vendor_key, count(spend)::INT AS active_months,
         regr_intercept(coalesce(spend, 0), month_no) AS intercept,
         regr_slope(coalesce(spend, 0), month_no) AS slope
  FROM (SELECT DISTINCT vendor_key, unnest(range(24)) AS month_no FROM bought)
  LEFT JOIN bought USING (vendor_key, month_no)
  GROUP BY vendor_key
)
SELECT vendor_key, make_date(2025, ahead - 23, 1) AS forecast_month, active_months,
       intercept + slope * ahead AS forecast_spend
FROM fitted, range(24, 27) months(ahead)
