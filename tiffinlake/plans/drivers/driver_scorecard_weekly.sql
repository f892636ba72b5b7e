-- uses: driver_availability_hourly, driver_ghosting
WITH activity AS (
    SELECT driver_id, hour_ts AS happened, ping_count AS pings FROM driver_availability_hourly
    UNION ALL BY NAME
    SELECT driver_id, accepted_ts AS happened, is_ghosting_candidate AS ghosted FROM driver_ghosting
), weeks AS (
    SELECT driver_id, date_trunc('week', happened)::DATE AS week_start_date, count(pings) AS active_hours,
           coalesce(sum(pings), 0)::BIGINT AS total_pings, count(ghosted) AS orders_with_accepted_event,
           count(*) FILTER (ghosted) AS ghosted_orders
    FROM activity
    GROUP BY ALL
)
SELECT *, ghosted_orders / nullif(orders_with_accepted_event, 0) AS ghosting_rate,
       if(active_hours >= 10 AND orders_with_accepted_event BETWEEN 5 AND 5 * ghosted_orders,
          'HIGH_GHOSTING', 'OK') AS driver_week_status
FROM weeks
