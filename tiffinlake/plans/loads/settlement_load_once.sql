WITH numbered AS (
    SELECT *, [settlement_date, reference_id, transaction_id, transaction_type, currency, amount_gross, processor_fee,
               amount_net] AS fields,
           (row_number() OVER (PARTITION BY source_file, ingested_at, fields ORDER BY source_row_number))::INTEGER
               AS occurrence
    FROM settlement_lines
)
SELECT DISTINCT ON (fields, occurrence) * EXCLUDE (fields, source_file, source_row_number, ingested_at),
       source_file, source_row_number, ingested_at
FROM numbered
ORDER BY ingested_at, source_file
