-- uses: gps_dedup, order_events_audit
WITH offers AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY assigned_ts, driver_id, accepted_ts NULLS LAST,
                                 rejected_ts NULLS LAST)::INTEGER AS assignment_attempt
    FROM (SELECT DISTINCT * FROM assignment_attempts)
    WHERE order_id IS NOT NULL AND driver_id IS NOT NULL AND assigned_ts IS NOT NULL
), trails AS (
    SELECT order_id, assignment_attempt, ping_ts, {'lat': latitude::DOUBLE, 'lon': longitude::DOUBLE} AS b,
           first(b) OVER (PARTITION BY order_id, assignment_attempt ORDER BY ping_ts, latitude, longitude) AS a
    FROM offers JOIN gps_dedup USING (driver_id)
    WHERE ping_ts >= accepted_ts AND ping_ts < accepted_ts + INTERVAL 10 MINUTE
      AND latitude IS NOT NULL AND longitude IS NOT NULL
), moves AS (
    SELECT order_id, assignment_attempt, min(ping_ts) AS first_move_ts
    FROM trails
    WHERE 2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
    )) > 50
    GROUP BY ALL
), endings AS (
    SELECT order_id, max(assignment_attempt) AS assignment_attempt,
           min(status_ts) FILTER (status = 'ARRIVED_AT_VENDOR') AS pickup_arrival_ts,
           min(status_ts) FILTER (status = 'DELIVERED') AS dropoff_ts
    FROM offers JOIN order_events_audit USING (order_id)
    WHERE accepted_ts IS NOT NULL
    GROUP BY order_id
)
SELECT md5(concat_ws('|', order_id, driver_id, array_to_string(
           [coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '') FOR ts IN [assigned_ts, accepted_ts, rejected_ts]], '|'
       ))) AS assignment_id,
       order_id, driver_id, assignment_attempt, assigned_ts, accepted_ts, rejected_ts,
       first_move_ts, pickup_arrival_ts, dropoff_ts
FROM offers
LEFT JOIN moves USING (order_id, assignment_attempt)
LEFT JOIN endings USING (order_id, assignment_attempt)
