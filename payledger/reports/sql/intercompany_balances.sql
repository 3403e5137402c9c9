SELECT *, a_booked_for_b - b_booked_for_a AS net_due_to_a,
       sum(a_booked_for_b - b_booked_for_a) OVER (
           PARTITION BY company_a, company_b ORDER BY post_month NULLS FIRST) AS cumulative_due_to_a
FROM (SELECT least(books, pays) AS company_a, greatest(books, pays) AS company_b, post_month,
             count(*) AS line_count,
             coalesce(sum(line_amount) FILTER (books < pays), 0) AS a_booked_for_b,
             coalesce(sum(line_amount) FILTER (books > pays), 0) AS b_booked_for_a
      FROM (SELECT trim(company_id, ' ') AS books, trim(target_company_id, ' ') AS pays, line_amount,
                   date_trunc('month', coalesce(post_date, tran_date))::DATE AS post_month
            FROM voucher_line JOIN voucher USING (voucher_key))
      WHERE books <> pays AND books <> '' AND pays <> ''
      GROUP BY ALL)
