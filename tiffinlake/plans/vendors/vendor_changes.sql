-- uses: vendor_listings
WITH every_sync_since_listed AS (
    SELECT vendor_id, ingested_at
    FROM (SELECT vendor_id, min(ingested_at) AS first_listed FROM vendor_listings GROUP BY vendor_id)
    JOIN (SELECT DISTINCT ingested_at FROM vendor_listings) ON ingested_at >= first_listed
), states AS (
    SELECT *, coalesce(listing_hash, md5(vendor_id || '|DEACTIVATED')) AS source_row_hash,
           lag(source_row_hash) OVER (PARTITION BY vendor_id ORDER BY ingested_at) AS hash_before
    FROM every_sync_since_listed LEFT JOIN vendor_listings USING (vendor_id, ingested_at)
)
SELECT vendor_id, vendor_name, cuisine_type, commission_rate_decimal, neighborhood_raw, neighborhood_canonical,
       ingested_at AS valid_from, listing_hash IS NOT NULL AS is_active, source_row_hash,
       if(is_active, if(hash_before IS NULL, 'NEW', 'CHANGED'), 'DEACTIVATED') AS change_type
FROM states
WHERE source_row_hash IS DISTINCT FROM hash_before
