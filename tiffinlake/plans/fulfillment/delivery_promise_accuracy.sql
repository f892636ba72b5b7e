-- uses: order_fulfillment
WITH errors AS (
    SELECT order_fulfillment.*, delivery_cycle_minutes - promised_eta_minutes AS minutes
    FROM order_fulfillment JOIN app_orders USING (order_id)
)
SELECT vendor_id, date_trunc('week', placed_ts)::DATE AS week_start_date, count(*) AS total_orders,
       count(delivery_cycle_minutes) AS delivered_orders, count(minutes) AS measured_orders,
       count(*) FILTER (minutes > 0) AS missed_orders, avg((minutes > 0)::INTEGER) AS miss_rate,
       avg(minutes) AS avg_error_minutes, avg(minutes) FILTER (minutes > 0) AS avg_miss_minutes,
       max(minutes) FILTER (minutes > 0) AS max_miss_minutes
FROM errors
GROUP BY ALL
