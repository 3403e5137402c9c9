-- uses: staged_with_keys, session_log_rows
SELECT staging_id,
       (row_number() OVER (PARTITION BY staging_id ORDER BY entry_no NULLS FIRST, place))::INT AS match_no,
       session_key, tran_no, l.* EXCLUDE (session_key, place)
FROM staged_with_keys JOIN session_log_rows l USING (session_key)
WHERE tran_no <> '' AND (starts_with(entity_id, tran_no) OR starts_with(column_value, tran_no))
