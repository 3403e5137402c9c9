-- uses: staged_with_keys, voucher_headers, voucher_details
SELECT *, reason IS NULL AS eligible
FROM (SELECT staging_id, status,
             CASE WHEN invoice_number = '' THEN 'EMPTY_NUMBER'
                  WHEN status = 'PUSHED' THEN 'ALREADY_PUSHED'
                  WHEN staging_id IN (SELECT staging_id FROM voucher_headers WHERE overflow UNION
                                      SELECT staging_id FROM voucher_details WHERE overflow)
                  THEN 'OVERFLOW'
                  WHEN line_count = 0 THEN 'NO_LINES' END AS reason
      FROM staged_with_keys)
