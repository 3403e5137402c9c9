SELECT *
FROM gl_account
QUALIFY company_id IS NULL OR gl_account_number IS NULL OR updated_at IS NULL
     OR row_number() OVER (PARTITION BY rtrim(company_id, ' '), rtrim(gl_account_number, ' ')
                           ORDER BY updated_at DESC NULLS LAST, gl_account_key DESC) = 1
