-- uses: order_fulfillment, driver_availability_hourly
WITH demand AS (
    SELECT time_bucket(INTERVAL 1 HOUR, placed_ts) AS hour_ts, neighborhood_canonical, count(*) AS orders_placed,
           count(*) FILTER (delivery_cycle_minutes > 45) AS late_orders, count(cancelled_ts) AS cancelled_orders,
           avg(delivery_cycle_minutes) AS avg_delivery_cycle_minutes
    FROM order_fulfillment
    GROUP BY ALL
), supplied AS (
    SELECT *, (SELECT count(*) FROM driver_availability_hourly WHERE hour_ts = demand.hour_ts) AS active_drivers
    FROM demand
)
SELECT *, orders_placed / nullif(active_drivers, 0) AS orders_per_active_driver,
       CASE WHEN orders_placed < 5 THEN 'LOW_VOLUME' WHEN active_drivers = 0 THEN 'NO_SUPPLY'
            WHEN 10 * late_orders >= 3 * orders_placed THEN 'SERVICE_DEGRADED'
            WHEN orders_placed >= 2 * active_drivers THEN 'DRIVER_SCARCITY' ELSE 'NORMAL' END AS surge_signal
FROM supplied
