-- uses: payload_values
SELECT arrival_seq,
       CASE WHEN code IN ('2_WAY', 'NON_PO') THEN 'TWO_WAY'
            WHEN code IN ('THREE_WAY', '3_WAY') OR code IS NULL THEN 'PO_MATCHED'
            ELSE code END AS invoice_type,
       v['invoiceNumber'].cleaned AS invoice_number, v['vendorKey'].whole AS vendor_key,
       v['vendorId'].cleaned AS vendor_id, v['companyId'].cleaned AS company_id,
       v['invoiceDate'].day AS invoice_date,
       if(v['exportDate'].raw <> '', v['exportDate'].day, received_at::DATE) AS export_date,
       v['dueDate'].day AS due_date, v['memo'].cleaned AS memo, v['sourceUrl'].cleaned AS source_url,
       v['currency'].cleaned AS currency, v['totalAmount'].amount AS total_amount
FROM (SELECT *, regexp_replace(upper(v['invoiceType'].cleaned), '[\s\v\pZ\x{FEFF}-]+', '_', 'g') AS code
      FROM payload_values WHERE line_index < 0)
JOIN invoice_arrival USING (arrival_seq)
