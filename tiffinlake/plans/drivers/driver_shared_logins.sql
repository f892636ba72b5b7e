-- uses: located_pings
WITH steps AS (
    SELECT driver_id, place AS b, lag(place) OVER track AS a,
           (epoch_us(ping_ts) - epoch_us(lag(ping_ts) OVER track)) / 36e8 AS hours
    FROM located_pings
    WINDOW track AS (PARTITION BY driver_id ORDER BY ping_ts, latitude, longitude)
), measured AS (
    SELECT *, 2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
    )) AS meters
    FROM steps
)
SELECT driver_id, count(meters) AS steps, count(*) FILTER (meters > 100 + 150000 * hours) AS jumps,
       jumps / nullif(steps, 0) AS jump_share, jumps >= 20 AND 20 * jumps >= steps AS is_shared_login
FROM measured
GROUP BY driver_id
