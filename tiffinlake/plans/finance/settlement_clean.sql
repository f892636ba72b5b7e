SELECT md5(concat(source_file, '|', source_row_number, '|', line.settlement_date, '|', trim(reference_id, ' '), '|',
                  trim(line.transaction_id, ' '))) AS settlement_line_id,
       try_cast(regexp_extract(line.settlement_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS settlement_date,
       reference_id AS reference_raw,
       nullif(regexp_replace(upper(reference_id), '^ *#|[[:space:]]', '', 'g'), '') AS reference_clean,
       nullif(trim(COLUMNS(['transaction_id', 'transaction_type', 'currency']), ' '), ''),
       texts[1] AS gross_amount_text, texts[2] AS processor_fee_text, texts[3] AS net_amount_text,
       amounts[1] AS gross_amount, amounts[2] AS processor_fee, amounts[3] AS net_amount,
       (line.transaction_type ILIKE '%refund%' OR gross_amount < 0 OR net_amount < 0) IS TRUE AS is_refund,
       source_file, source_row_number, ingested_at
FROM (SELECT *, [nullif(array_to_string(regexp_extract_all(amount, '[\d.-]'), ''), '')
                 FOR amount IN [amount_gross, processor_fee, amount_net]] AS texts,
             [try_cast(kept AS DECIMAL(18, 4)) FOR kept IN texts] AS amounts
      FROM settlement_lines) AS line
