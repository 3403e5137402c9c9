-- uses: import_queue
SELECT position, staging_id, invoice_number, company_id, vendor_id, vendor_key, total_amount, status,
       session_key, export_date, created_at
FROM import_queue
WHERE position <= 100
