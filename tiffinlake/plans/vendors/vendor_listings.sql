-- uses: vendor_clean
SELECT DISTINCT ON (vendor_id, ingested_at) vendor_clean.*, go_live_date,
       md5(concat(vendor_id, '|', vendor_name, '|', cuisine_type, '|', commission_rate_decimal, '|',
                  neighborhood_canonical, '|', neighborhood_raw)) AS listing_hash
FROM vendor_clean NATURAL JOIN (SELECT source_file, source_row_number, ingested_at, go_live_date FROM vendor_sheet)
WHERE vendor_id IS NOT NULL
ORDER BY source_updated_at DESC NULLS LAST, source_row_number DESC, source_file DESC
