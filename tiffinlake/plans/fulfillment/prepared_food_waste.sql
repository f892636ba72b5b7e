-- uses: order_stage_times
SELECT app_orders.vendor_id, count(*) AS total_orders, count(*) FILTER (cancelled_after_food_prepared) AS wasted_orders,
       avg(cancelled_after_food_prepared::INTEGER) AS cancel_after_prep_rate,
       coalesce(sum(subtotal_amount) FILTER (cancelled_after_food_prepared), 0)::DECIMAL(28, 4) AS wasted_order_value
FROM app_orders JOIN order_stage_times USING (order_id)
GROUP BY ALL
