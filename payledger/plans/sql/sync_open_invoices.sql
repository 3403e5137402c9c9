-- uses: unpaid_vouchers
-- What earlier runs have delivered is all that the run before could see.
SELECT voucher_key, vendor_id, balance, updated_at, min(run_no) AS first_run, max(run_no) AS last_run
FROM (SELECT *, (SELECT max(updated_at) FROM unpaid_vouchers WHERE updated_at < before) AS reached
      FROM (VALUES (1, NULL, TIMESTAMP '2024-01-01'),
                   (2, TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01'),
                   (3, TIMESTAMP '2024-07-01', TIMESTAMP '2025-01-01')) runs(run_no, before, run_at))
JOIN unpaid_vouchers ON coalesce(updated_at < run_at, true) AND (reached IS NULL OR updated_at >= reached)
GROUP BY ALL
