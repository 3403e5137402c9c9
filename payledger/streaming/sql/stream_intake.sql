-- uses: intake_invoices
SELECT arrival_seq, verdict, staging_id, existing_staging_id FROM intake_invoices
