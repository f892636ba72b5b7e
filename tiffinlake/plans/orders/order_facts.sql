SELECT order_id, customer_id, vendor_id, driver_id, created_at, delivered_at, cancelled_at,
       status AS status_current, subtotal_amount AS order_value_app, delivery_fee, small_order_surcharge,
       discount_amount, promised_eta_minutes,
       cancelled_at IS NOT NULL AS is_cancelled, delivered_at IS NOT NULL AS is_delivered,
       TIMESTAMPTZ '2025-03-10 02:00:00+00' AS ingested_at, DATE '2025-03-10' AS source_snapshot_date
FROM app_orders
