-- uses: vendor_versions
SELECT order_id, app_orders.vendor_id, created_at, valid_from, is_active, vendor_name, cuisine_type,
       commission_rate_decimal, neighborhood_canonical
FROM app_orders
ASOF LEFT JOIN vendor_versions ON app_orders.vendor_id = vendor_versions.vendor_id AND created_at >= valid_from
