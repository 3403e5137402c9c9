-- uses: match_import_log, resolve_import_attempts, import_failure_messages
SELECT staging_id,
       'Import failed for invoice ' || if(invoice_number = '', staging_id::VARCHAR, invoice_number) AS subject,
       concat('Staging ID: ', staging_id, e'\nInvoice Number / TranNo: ', invoice_number,
              e'\nCompany: ', company_id, e'\nVendor ID: ', vendor_id, e'\nSessionKey: ', session_key,
              e'\nResultCode: ', if(ours, -100, result_code),
              e'\nAttempts: ', if(ours, 1, coalesce(attempt_count, 1)),
              e'\nResultMessage: ', if(ours, message, failure_message),
              e'\nMigration Log:\n', coalesce(blocks, 'No log rows were found.'),
              if(ours, concat(e'\nException:', e'\n' || nullif(message, '')), '')) AS body
FROM (SELECT *, status = 'STAGING_FAILED' AS ours FROM staged_invoice
      WHERE status IN ('STAGING_FAILED', 'IMPORT_FAILED') AND session_key IS NOT NULL)
LEFT JOIN resolve_import_attempts USING (session_key)
LEFT JOIN import_failure_messages USING (staging_id)
LEFT JOIN (SELECT staging_id, string_agg(
                    concat('EntryNo: ', entry_no, e'\nStatus: ', status, e'\nEntityID: ', entity_id,
                           e'\nColumnID: ', column_id, e'\nColumnValue: ', column_value,
                           e'\nComment: ', log_comment), e'\n\n' ORDER BY match_no) AS blocks
           FROM match_import_log GROUP BY staging_id) USING (staging_id)
