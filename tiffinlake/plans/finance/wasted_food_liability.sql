-- uses: order_reconciled_revenue, order_stage_times
SELECT order_id, flows.vendor_id, coalesce(subtotal_amount, 0)::DECIMAL(18, 4) AS food_value, driver_cost,
       refunded_amount, (collected_amount - refunded_amount)::DECIMAL(28, 4) AS borne_by_customer,
       recovered_amount AS borne_by_vendor,
       (food_value + driver_cost - borne_by_customer - borne_by_vendor)::DECIMAL(28, 4) AS borne_by_platform,
       CASE greatest(borne_by_platform, borne_by_vendor, borne_by_customer) WHEN borne_by_platform THEN 'PLATFORM'
            WHEN borne_by_vendor THEN 'VENDOR' ELSE 'CUSTOMER' END AS main_payer
FROM order_reconciled_revenue AS flows JOIN app_orders USING (order_id) JOIN order_stage_times USING (order_id)
WHERE cancelled_after_food_prepared
