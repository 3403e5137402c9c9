-- uses: staged_with_keys, staged_line_rows
SELECT staging_id, line_index, post_date, v.gl_account_key AS version_key, v.status AS version_status,
       v.status IS NOT DISTINCT FROM 1 AS active
FROM staged_line_rows l
JOIN staged_with_keys USING (staging_id)
LEFT JOIN gl_account a ON a.gl_account_key = l.gl_account_key
LEFT JOIN gl_account v ON rtrim(v.company_id, ' ') = rtrim(a.company_id, ' ')
      AND rtrim(v.gl_account_number, ' ') = rtrim(a.gl_account_number, ' ')
      AND v.updated_at::DATE <= post_date
QUALIFY row_number() OVER (PARTITION BY staging_id, line_index
                           ORDER BY v.updated_at DESC, v.gl_account_key DESC) = 1
