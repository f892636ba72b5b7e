-- uses: located_pings
WITH pairs AS (
    SELECT DISTINCT driver_id, ping_ts, place AS a, lead(place) OVER route AS b,
           (epoch_us(lead(ping_ts) OVER route) - epoch_us(ping_ts)) / 1e6 AS seconds
    FROM app_orders JOIN located_pings USING (driver_id)
    WHERE ping_ts BETWEEN picked_up_at AND delivered_at
    WINDOW route AS (PARTITION BY order_id ORDER BY ping_ts, latitude, longitude)
), centres AS (
    SELECT geo_area_id, {'lat': latitude::DOUBLE, 'lon': longitude::DOUBLE} AS c
    FROM geo_areas
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), steps AS (
    SELECT *, 2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
           )) AS meters,
           (SELECT geo_area_id FROM centres
            ORDER BY 2 * 6371000 * asin(sqrt(sin(radians(c.lat - a.lat) / 2) ** 2
                + sin(radians(c.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(c.lat))
            )), geo_area_id
            LIMIT 1) AS geo_area_id
    FROM pairs
    WHERE seconds > 0 AND seconds <= 120
), hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ping_ts) AS hour_ts, geo_area_id, count(*) AS step_count,
           count(DISTINCT driver_id) AS driver_count, sum(meters) AS meters, sum(seconds) AS seconds
    FROM steps
    WHERE 3.6 * meters / seconds <= 120 AND geo_area_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (meters, seconds), 3.6 * meters / seconds AS speed_kmh,
       3.6 * sum(meters) OVER area / sum(seconds) OVER area AS usual_speed_kmh,
       speed_kmh / nullif(usual_speed_kmh, 0) AS speed_ratio
FROM hours
WINDOW area AS (PARTITION BY geo_area_id)
