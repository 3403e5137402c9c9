-- uses: payload_objects, payload_fields
-- Each header and line with a map from field name to its readings.
SELECT arrival_seq, line_index, v
FROM payload_objects
LEFT JOIN (SELECT arrival_seq, line_index,
                  map_from_entries(list((field, struct_pack(raw, text, cleaned, day, amount, whole)))) AS v
           FROM payload_fields GROUP BY ALL) USING (arrival_seq, line_index)
