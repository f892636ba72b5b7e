SELECT DISTINCT ON (vendor_id) vendor_id, {'lat': pickup_latitude::DOUBLE, 'lon': pickup_longitude::DOUBLE} AS v
FROM vendor_sheet
WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
ORDER BY ingested_at DESC, source_row_number DESC, source_file DESC
