WITH numbers AS (
    SELECT *, contains(commission_rate, '%') AS has_sign,
           try_cast(replace(commission_rate, '%', '') AS DECIMAL(30, 20)) AS number
    FROM vendor_sheet
)
SELECT vendor_id, nullif(trim(COLUMNS(['vendor_name', 'cuisine_type']), ' '), ''),
       if(has_sign OR regexp_full_match(commission_rate, ' *\d+(\.\d+)? *'),
          try_cast(round(if(has_sign OR number > 1, number * 0.01, number), 6) AS DECIMAL(9, 6)),
          NULL) AS commission_rate_decimal,
       neighborhood AS neighborhood_raw,
       concat(neighborhood).trim(' ').regexp_replace('[^[:alnum:] ]', '', 'g').lower() AS neighborhood_canonical,
       updated_at AS source_updated_at, source_file, source_row_number, ingested_at
FROM numbers
