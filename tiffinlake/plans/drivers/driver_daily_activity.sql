-- uses: gps_dedup, located_pings
WITH steps AS (
    SELECT driver_id, event_date, place AS b,
           lag(place) OVER (PARTITION BY driver_id, event_date ORDER BY ping_ts, latitude, longitude) AS a
    FROM located_pings
), travelled AS (
    SELECT driver_id, event_date,
           sum(2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
           ))) AS meters
    FROM steps
    GROUP BY ALL
)
SELECT driver_id, event_date, count(*) AS ping_count, count(*) / 2 AS active_minutes,
       coalesce(any_value(meters), 0) AS distance_meters
FROM gps_dedup LEFT JOIN travelled USING (driver_id, event_date)
WHERE driver_id IS NOT NULL
GROUP BY driver_id, event_date
