-- uses: payload_fields
SELECT arrival_seq, line_index, field,
       CASE WHEN unreadable THEN 'UNREADABLE'
            WHEN field IN ('invoiceDate', 'dueDate') AND text <> '' AND day IS NULL THEN 'BAD_DATE'
            WHEN field = 'invoiceNumber' AND text <> '' AND cleaned IS NULL THEN 'BLANK'
            WHEN length(cleaned) > MAP {
              'currency': 10, 'companyId': 20, 'unitMeasure': 20, 'invoiceNumber': 50, 'vendorId': 50,
              'poNumber': 50, 'department': 50, 'costCenter': 50, 'glAccountNumber': 50, 'itemId': 100,
              'glAccountDescription': 255, 'sourceUrl': 500}[field] THEN 'TOO_LONG'
       END AS reason
FROM payload_fields
WHERE reason IS NOT NULL
