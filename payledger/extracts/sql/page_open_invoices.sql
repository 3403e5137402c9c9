-- uses: unpaid_vouchers
SELECT request_no, page, page_size, position, voucher_key, balance, updated_at
FROM (VALUES (1, 1, 100), (2, 3, 25), (3, 2, 500), (4, 7, 1)) corrected(request_no, page, page_size)
JOIN unpaid_vouchers ON position > (page - 1) * page_size AND position <= page * page_size
