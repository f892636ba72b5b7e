-- uses: order_event_times, order_stage_times, vendor_versions
SELECT order_id, customer_id, vendor_id, driver_id, neighborhood_canonical, cuisine_type,
       ifnull(placed, created_at) AS placed_ts, ifnull(delivered, delivered_at) AS delivered_ts,
       ifnull(cancelled, cancelled_at) AS cancelled_ts,
       date_diff('microsecond', placed_ts, delivered_ts) / 6e7 AS delivery_cycle_minutes,
       delivery_cycle_minutes > 45 AS is_late_delivery_45m,
       if(delivered_ts IS NULL, 'UNKNOWN', ['0-30', '31-45', '46-60', '60+'][
           1 + len([edge FOR edge IN [30, 45, 60] IF edge < delivery_cycle_minutes])]) AS delivery_time_bucket,
       date_diff('microsecond', placed_ts, cancelled_ts) / 6e7 AS cancel_after_minutes,
       kitchen_time_minutes, driver_wait_time_minutes, cancelled_after_food_prepared
FROM order_event_times
JOIN (SELECT * EXCLUDE (vendor_id) FROM order_stage_times) USING (order_id)
LEFT JOIN (FROM vendor_versions WHERE is_current) USING (vendor_id)
