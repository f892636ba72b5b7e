-- uses: order_vendor_as_of
SELECT vendor_id, date_trunc('month', created_at)::DATE AS month_start, count(*) AS delivered_orders,
       count(*) - count(commission_rate_decimal) AS orders_without_rate,
       coalesce(sum(subtotal_amount), 0)::DECIMAL(28, 4) AS order_value,
       coalesce(sum(round(subtotal_amount::DECIMAL(28, 4) * commission_rate_decimal, 4)), 0)::DECIMAL(28, 4)
           AS commission_amount,
       sum(list_sum([0, delivery_fee, small_order_surcharge]))::DECIMAL(28, 4) AS customer_fees,
       (commission_amount + customer_fees)::DECIMAL(28, 4) AS platform_revenue
FROM app_orders JOIN (SELECT order_id, commission_rate_decimal FROM order_vendor_as_of) USING (order_id)
WHERE delivered_at IS NOT NULL
GROUP BY vendor_id, month_start
