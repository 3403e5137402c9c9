-- uses: extract_companies, extract_vendors, extract_customers, extract_gl_accounts, unpaid_vouchers
-- uses: extract_invoice_lines, extract_purchase_orders, extract_receipts, extract_statements
SELECT extract_name, len(times) AS row_count, (len(times) + size - 1) // size AS page_count,
       coalesce(list_max(times), TIMESTAMP '2024-01-01') AS next_cursor
FROM (SELECT extract_name, size,
             [moment FOR moment IN coalesce(changes, []) IF moment >= TIMESTAMP '2024-01-01'] AS times
      FROM (SELECT 'vendors' AS extract_name, 100 AS size, list(updated_at) AS changes FROM extract_vendors
            UNION ALL SELECT 'customers', 100, list(updated_at) FROM extract_customers
            UNION ALL SELECT 'gl_accounts', 500, list(updated_at) FROM extract_gl_accounts
            UNION ALL SELECT 'open_invoices', 100, list(updated_at) FROM unpaid_vouchers
            UNION ALL SELECT 'invoice_lines', 100, list(updated_at)
                      FROM extract_invoice_lines JOIN voucher USING (voucher_key)
            UNION ALL SELECT 'invoices_with_lines', 100, list(updated_at) FROM unpaid_vouchers
            UNION ALL SELECT 'purchase_orders', 100, list(po_date) FROM extract_purchase_orders
            UNION ALL SELECT 'receipts', 100, list(receipt_date) FROM extract_receipts
            UNION ALL SELECT 'statements', 100, list(updated_at) FROM extract_statements))
UNION ALL
SELECT 'companies', count(*), 1, NULL FROM extract_companies
