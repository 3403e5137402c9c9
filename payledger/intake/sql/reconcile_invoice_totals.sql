-- uses: payload_documents, payload_values
SELECT *, line_total - total_amount AS gap, coalesce(abs(gap) > 0.01, false) AS mismatch
FROM (SELECT arrival_seq, count(*)::INT - 1 AS line_count,
             CASE WHEN NOT bool_or(line_index >= 0 AND amount IS NULL)
                  THEN coalesce(sum(amount) FILTER (line_index >= 0), 0) END AS line_total,
             max(amount) FILTER (line_index < 0) AS total_amount
      FROM (SELECT arrival_seq, line_index, if(sent.raw IS NULL, 0, sent.amount) AS amount
            FROM (SELECT *, v[if(line_index < 0, 'totalAmount', 'lineAmount')] AS sent
                  FROM payload_values)
            JOIN payload_documents USING (arrival_seq)
            WHERE has_lines)
      GROUP BY arrival_seq)
