-- uses: staged_with_keys, staged_line_rows
SELECT staging_id, line_index, tran_no, 'IN' AS tran_type_id, coalesce(line_number, 1) AS seq_no,
       coalesce(l.description[:40], '') AS description,
       coalesce(l.description[:255], '') AS extended_comment,
       TRY_CAST(billed AS DECIMAL(15,2)) AS amount, TRY_CAST(units AS DECIMAL(16,8)) AS quantity,
       TRY_CAST(price AS DECIMAL(15,2)) AS unit_cost,
       replace(coalesce(l.gl_account_number, a.gl_account_number), '-', '')[:100] AS gl_account_number,
       item_id[:30] AS item_id, if(line_type = 'PO_MATCHED', 2, 1) AS match_status,
       po_number[:10] AS po_number, po_line_number, s.company_id[:3] AS target_company_id,
       unit_measure[:6] AS unit_measure, 0 AS process_status, '001' AS tax_schedule,
       'Nontaxable' AS tax_class,
       greatest(abs(billed), price) >= 10000000000000 OR abs(units) >= 100000000 AS overflow
FROM (SELECT *,
             round(coalesce(line_amount, unit_cost::DECIMAL(30,4) * if(quantity <> 0, quantity, 1), 0),
                   2) AS billed,
             if(quantity <> 0, quantity, if(line_amount < 0, -1, 1)) AS units,
             round(abs(if(unit_cost IS NULL OR (unit_cost = 0 AND line_amount < 0),
                          line_amount, unit_cost)), 2) AS price
      FROM staged_line_rows) l
JOIN staged_with_keys s USING (staging_id)
LEFT JOIN gl_account a USING (gl_account_key)
