-- uses: vendor_changes, vendor_listings
-- The vendor dimension without its surrogate key, whose value is not part of the definition.
SELECT vendor_id, vendor_name, cuisine_type, commission_rate_decimal, neighborhood_raw, neighborhood_canonical,
       go_live_date, valid_from, lead(valid_from) OVER (PARTITION BY vendor_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, is_active, valid_from AS ingested_at, source_row_hash
FROM vendor_changes
LEFT JOIN (SELECT vendor_id, ingested_at AS valid_from, go_live_date FROM vendor_listings) USING (vendor_id, valid_from)
