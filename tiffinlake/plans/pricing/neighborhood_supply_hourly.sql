-- uses: located_pings
WITH centres AS (
    SELECT geo_area_id, {'lat': latitude::DOUBLE, 'lon': longitude::DOUBLE} AS b
    FROM geo_areas
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), placed AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ping_ts) AS hour_ts, driver_id,
           (SELECT geo_area_id FROM centres
            ORDER BY 2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
                + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
            )), geo_area_id
            LIMIT 1) AS geo_area_id
    FROM (SELECT *, place AS a FROM located_pings)
), belonging AS (
    SELECT DISTINCT ON (hour_ts, driver_id) hour_ts, driver_id, geo_area_id
    FROM placed
    GROUP BY hour_ts, driver_id, geo_area_id
    ORDER BY count(*) DESC, geo_area_id
)
SELECT hour_ts, geo_area_id, neighborhood_canonical, count(*) AS active_drivers
FROM belonging JOIN geo_areas USING (geo_area_id)
GROUP BY ALL
