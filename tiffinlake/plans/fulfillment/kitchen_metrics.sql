-- uses: order_stage_times
SELECT date_trunc('week', created_at)::DATE AS week_start_date, count(*) AS total_orders,
       avg(kitchen_time_minutes) AS avg_kitchen_minutes, avg(wait_until_ready_minutes) AS avg_driver_wait_minutes,
       count(*) FILTER (cancelled_after_food_prepared) AS cancelled_after_prep,
       avg(cancelled_after_food_prepared::INTEGER) AS cancel_after_prep_rate
FROM app_orders JOIN order_stage_times USING (order_id)
GROUP BY ALL
