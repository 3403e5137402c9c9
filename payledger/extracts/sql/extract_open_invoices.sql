-- uses: unpaid_vouchers
-- The latest changes come first, so a cursor leaves their positions as they are.
SELECT * FROM unpaid_vouchers WHERE updated_at >= TIMESTAMP '2024-01-01'
