-- uses: gps_dedup
WITH loaded AS (
    SELECT driver_id, event_date,
           (SELECT count(*) FROM app_orders
            WHERE driver_id = ping.driver_id AND accepted_at <= ping_ts
              AND ping_ts < least(delivered_at, cancelled_at)) AS open_orders
    FROM gps_dedup AS ping
    WHERE driver_id IS NOT NULL
)
SELECT driver_id, event_date, count(*) / 2 AS active_minutes, count(*) FILTER (open_orders > 0) / 2 AS busy_minutes,
       busy_minutes / active_minutes AS utilization, max(open_orders) AS most_open_orders
FROM loaded
GROUP BY driver_id, event_date
