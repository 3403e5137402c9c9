-- uses: payload_objects
-- One row per field of every header and line, with its value read in each way that may apply.
SELECT *,
       nullif(regexp_replace(text, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g'), '') AS cleaned,
       CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d(T|$)')
            THEN TRY_CAST(left(text, 10) AS DATE) END AS day,
       wanted <> 'list' AND raw IS NOT NULL AND text IS NULL AND amount IS NULL
         AND whole IS NULL AS unreadable
FROM (
  SELECT *,
         CASE WHEN wanted = 'text' AND kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN raw END AS text,
         CASE WHEN wanted = 'amount' THEN TRY_CAST(raw AS DECIMAL(19,4)) END AS amount,
         CASE WHEN wanted = 'whole' AND TRY_CAST(raw AS DECIMAL(38,18)) % 1 = 0
              THEN TRY_CAST(raw AS BIGINT) END AS whole
  FROM (
    SELECT arrival_seq, line_index, f.key AS field, f.type AS kind,
           json_extract_string(f.value, '$') AS raw,
           CASE WHEN line_index < 0 THEN CASE
                  WHEN field = 'lines' THEN 'list'
                  WHEN field = 'vendorKey' THEN 'whole'
                  WHEN field = 'totalAmount' THEN 'amount'
                  WHEN field IN ('invoiceType', 'invoiceNumber', 'vendorId', 'companyId', 'invoiceDate',
                                 'exportDate', 'dueDate', 'memo', 'sourceUrl', 'currency') THEN 'text' END
                WHEN field IN ('lineNumber', 'itemKey', 'poKey', 'poLineKey', 'poLineNumber',
                               'rcvrLineKey', 'sTaxClassKey', 'glAccountKey') THEN 'whole'
                WHEN field IN ('unitCost', 'quantity', 'lineAmount', 'quantityOrdered',
                               'quantityReceived', 'quantityInvoiced', 'quantityOpenToReceive',
                               'quantityReturnedForCredit', 'quantityReturnedForReplacement') THEN 'amount'
                WHEN field IN ('lineType', 'itemId', 'unitMeasure', 'poNumber', 'description',
                               'department', 'costCenter', 'glAccountNumber',
                               'glAccountDescription') THEN 'text'
           END AS wanted
    FROM (SELECT * FROM payload_objects WHERE json_type(item) = 'OBJECT'), json_each(item) f))
