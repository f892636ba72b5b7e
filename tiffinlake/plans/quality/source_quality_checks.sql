-- uses: gps_clean, settlement_clean, vendor_clean
WITH positions AS (
    SELECT try_cast(COLUMNS(['latitude', 'longitude']) AS DECIMAL(18, 15)) FROM gps_pings
)
SELECT 'ping_no_time' AS check_name, count(*) AS checked_rows,
       count(*) - (SELECT count(*) FROM gps_clean) AS failed_rows FROM gps_pings
UNION ALL SELECT 'ping_no_driver', count(*), count(*) - count(driver_id) FROM gps_pings
UNION ALL SELECT 'ping_bad_position', count(*), count(*) FILTER (
    (abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)) IS NOT TRUE) FROM positions
UNION ALL SELECT 'order_delivered_early', count(*), count(*) FILTER (delivered_at < created_at) FROM app_orders
UNION ALL SELECT 'order_two_outcomes', count(*), count(delivered_at) FILTER (cancelled_at IS NOT NULL) FROM app_orders
UNION ALL SELECT 'order_unknown_vendor', count(*), count(*) FILTER (
    (vendor_id IN (SELECT vendor_id FROM vendor_sheet)) IS NOT TRUE) FROM app_orders
UNION ALL SELECT 'event_incomplete', count(*), count(*) FILTER (
    order_id IS NULL OR status IS NULL OR status_ts IS NULL) FROM order_status_audit
UNION ALL SELECT 'event_unknown_order', count(*), count(order_id) FILTER (
    order_id NOT IN (SELECT order_id FROM app_orders)) FROM order_status_audit
UNION ALL SELECT 'line_no_reference', count(*), count(*) - count(reference_clean) FROM settlement_clean
UNION ALL SELECT 'line_bad_sum', count(*), count(*) FILTER (
    gross_amount - processor_fee <> net_amount) FROM settlement_clean
UNION ALL SELECT 'line_repeated_id', count(*), count(*) FILTER (sharing > 1)
    FROM (SELECT count(*) OVER (PARTITION BY settlement_line_id) AS sharing FROM settlement_clean)
UNION ALL SELECT 'vendor_bad_rate', count(*), count(*) FILTER (
    (commission_rate_decimal BETWEEN 0 AND 1) IS NOT TRUE) FROM vendor_clean
UNION ALL SELECT 'vendor_repeated', count(*), count(*) FILTER (sharing > 1)
    FROM (SELECT count(vendor_id) OVER (PARTITION BY vendor_id, ingested_at) AS sharing FROM vendor_clean)
