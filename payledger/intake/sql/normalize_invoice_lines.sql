-- uses: payload_values
SELECT arrival_seq, line_index,
       CASE WHEN code IN ('PO', 'RECEIPT_MATCHED', 'RECEIVER_MATCHED') THEN 'PO_MATCHED'
            WHEN code IN ('NON_PO', 'FREIGHT', 'PACKAGING', 'MISC', 'MISC_CHARGE') THEN 'ADDITIONAL_CHARGE'
            WHEN code IS NOT NULL THEN code
            WHEN v['poLineKey'].whole IS NULL AND v['rcvrLineKey'].whole IS NULL THEN 'ADDITIONAL_CHARGE'
            ELSE 'PO_MATCHED' END AS line_type,
       TRY_CAST(v['lineNumber'].whole AS INT) AS line_number, v['itemKey'].whole AS item_key,
       v['itemId'].cleaned AS item_id, v['unitCost'].amount AS unit_cost,
       v['quantity'].amount AS quantity, v['unitMeasure'].cleaned AS unit_measure,
       v['lineAmount'].amount AS line_amount, v['poKey'].whole AS po_key,
       v['poNumber'].cleaned AS po_number, v['poLineKey'].whole AS po_line_key,
       TRY_CAST(v['poLineNumber'].whole AS INT) AS po_line_number,
       v['rcvrLineKey'].whole AS rcvr_line_key,
       coalesce(v['description'].cleaned, h['memo'].cleaned, regexp_replace(
         concat(coalesce(nullif(v['lineType'].text, ''), 'Invoice line'), ' for invoice ',
                h['invoiceNumber'].text),
         '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g')) AS description,
       v['sTaxClassKey'].whole AS s_tax_class_key, v['department'].cleaned AS department,
       v['costCenter'].cleaned AS cost_center, v['glAccountKey'].whole AS gl_account_key,
       v['glAccountNumber'].cleaned AS gl_account_number,
       v['glAccountDescription'].cleaned AS gl_account_description,
       v['quantityOrdered'].amount AS quantity_ordered,
       v['quantityReceived'].amount AS quantity_received,
       v['quantityInvoiced'].amount AS quantity_invoiced,
       v['quantityOpenToReceive'].amount AS quantity_open_to_receive,
       v['quantityReturnedForCredit'].amount AS quantity_returned_for_credit,
       v['quantityReturnedForReplacement'].amount AS quantity_returned_for_replacement
FROM (SELECT *, regexp_replace(upper(v['lineType'].cleaned), '[\s\v\pZ\x{FEFF}-]+', '_', 'g') AS code
      FROM payload_values WHERE line_index >= 0)
JOIN (SELECT arrival_seq, v AS h FROM payload_values WHERE line_index < 0) USING (arrival_seq)
