-- uses: order_fulfillment
SELECT neighborhood_canonical, count(*) AS total_orders, count(is_late_delivery_45m) AS delivered_orders,
       count(*) FILTER (is_late_delivery_45m) AS late_orders, avg(is_late_delivery_45m::INTEGER) AS late_rate,
       avg(delivery_cycle_minutes) AS avg_delivery_cycle_minutes
FROM order_fulfillment
GROUP BY ALL
