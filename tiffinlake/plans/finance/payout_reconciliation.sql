SELECT order_id,
       CASE WHEN count(created_at) = 0 THEN 'UNKNOWN_ORDER'
            WHEN delivered_at IS NOT NULL AND count(is_payout) = 0 THEN 'UNPAID'
            WHEN delivered_at IS NULL AND count(is_payout) > 0 THEN 'NOT_DELIVERED'
            WHEN bool_or(payout.driver_id <> app_orders.driver_id) THEN 'WRONG_DRIVER' END AS issue,
       app_orders.driver_id AS order_driver_id, count(is_payout) AS payout_rows,
       sum(list_sum([0, driver_payout_amount, driver_surge_bonus_amount]))::DECIMAL(28, 4) AS paid_amount
FROM app_orders FULL JOIN (SELECT DISTINCT *, true AS is_payout FROM driver_payouts) AS payout USING (order_id)
GROUP BY order_id, app_orders.driver_id, delivered_at
HAVING issue IS NOT NULL
