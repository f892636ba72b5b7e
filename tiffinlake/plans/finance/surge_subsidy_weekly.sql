SELECT date_trunc('week', created_at)::DATE AS week_start_date, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (driver_surge_bonus_amount > 0 OR customer_surge_fee > 0) AS surge_orders,
       coalesce(sum(driver_surge_bonus_amount), 0)::DECIMAL(28, 4) AS surge_bonus_amount,
       coalesce(sum(customer_surge_fee), 0)::DECIMAL(28, 4) AS surge_fee_amount,
       (surge_bonus_amount - surge_fee_amount)::DECIMAL(28, 4) AS net_subsidy,
       surge_fee_amount::DOUBLE / nullif(surge_bonus_amount, 0) AS fee_coverage
FROM app_orders LEFT JOIN (SELECT DISTINCT * FROM driver_payouts) USING (order_id)
GROUP BY week_start_date
