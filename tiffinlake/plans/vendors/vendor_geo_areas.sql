-- uses: vendor_versions
WITH latest AS (
    SELECT DISTINCT ON (vendor_id) vendor_id, neighborhood_raw, neighborhood_canonical AS form
    FROM vendor_versions WHERE is_active ORDER BY valid_from DESC
), known AS (
    SELECT *, concat(written).trim(' ').regexp_replace('[^[:alnum:] ]', '', 'g').lower() AS form
    FROM (SELECT *, unnest(list_append(spellings, neighborhood_canonical)) AS written FROM geo_areas)
    WHERE form <> ''
)
SELECT DISTINCT ON (vendor_id) vendor_id, neighborhood_raw, geo_area_id,
       coalesce(neighborhood_canonical, form) AS neighborhood_canonical, city, region,
       geo_area_id IS NOT NULL AS is_mapped
FROM latest LEFT JOIN known USING (form)
ORDER BY geo_area_id
