-- uses: order_events_combined, located_pings, pickups
WITH trips AS (
    SELECT order_id, driver_id, vendor_id, min(status_ts) FILTER (events.status = 'ACCEPTED') AS accepted,
           min(status_ts) FILTER (events.status = 'ARRIVED_AT_VENDOR') AS logged_arrival,
           min(status_ts) FILTER (events.status IN ('DELIVERED', 'CANCELLED')) AS ended
    FROM app_orders JOIN order_events_combined AS events USING (order_id)
    WHERE driver_id IS NOT NULL
    GROUP BY ALL
    HAVING accepted IS NOT NULL
), trails AS (
    SELECT order_id, ping_ts, 2 * 6371000 * asin(sqrt(sin(radians(v.lat - place.lat) / 2) ** 2
               + sin(radians(v.lon - place.lon) / 2) ** 2 * cos(radians(place.lat)) * cos(radians(v.lat))
           )) AS meters,
           min(ping_ts) FILTER (meters <= 50) OVER (PARTITION BY order_id) AS gps_arrived_ts
    FROM trips JOIN located_pings USING (driver_id) LEFT JOIN pickups USING (vendor_id)
    WHERE ping_ts >= accepted AND ping_ts < coalesce(ended, accepted + INTERVAL 2 HOUR)
), visits AS (
    SELECT order_id, gps_arrived_ts, min(ping_ts) FILTER (meters > 50 AND ping_ts > gps_arrived_ts) AS gps_departed_ts
    FROM trails
    GROUP BY order_id, gps_arrived_ts
)
SELECT order_id, driver_id, vendor_id, gps_arrived_ts, gps_departed_ts,
       date_diff('microsecond', gps_arrived_ts, gps_departed_ts) / 6e7 AS gps_wait_minutes,
       date_diff('microsecond', logged_arrival, gps_arrived_ts) / 1e6 AS arrival_gap_seconds,
       CASE WHEN v IS NULL THEN 'NO_VENDOR_POSITION' WHEN visits.order_id IS NULL THEN 'NO_GPS'
            WHEN gps_arrived_ts IS NULL THEN 'NO_ARRIVAL' WHEN gps_departed_ts IS NULL THEN 'NO_DEPARTURE'
            ELSE 'COMPLETE' END AS visit_status
FROM trips LEFT JOIN pickups USING (vendor_id) LEFT JOIN visits USING (order_id)
