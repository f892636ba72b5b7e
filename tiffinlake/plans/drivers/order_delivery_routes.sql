-- uses: located_pings
WITH steps AS (
    SELECT order_id, place AS b, lag(place) OVER route AS a, row_number() OVER route AS step,
           (epoch_us(ping_ts) - epoch_us(lag(ping_ts) OVER route)) / 1e6 AS gap
    FROM app_orders JOIN located_pings USING (driver_id)
    WHERE ping_ts BETWEEN picked_up_at AND delivered_at
    WINDOW route AS (PARTITION BY order_id ORDER BY ping_ts, latitude, longitude)
), routes AS (
    SELECT order_id, count(*) AS pings, max(gap) AS longest_gap_seconds, arg_min(b, step) AS s, arg_max(b, step) AS e,
           sum(2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
           ))) AS route_meters
    FROM steps
    GROUP BY order_id
)
SELECT order_id, driver_id, coalesce(pings, 0) AS ping_count, route_meters,
       if(pings >= 2, 2 * 6371000 * asin(sqrt(sin(radians(e.lat - s.lat) / 2) ** 2
           + sin(radians(e.lon - s.lon) / 2) ** 2 * cos(radians(s.lat)) * cos(radians(e.lat))
       )), NULL) AS displacement_meters,
       longest_gap_seconds
FROM app_orders LEFT JOIN routes USING (order_id)
WHERE driver_id IS NOT NULL AND picked_up_at <= delivered_at
