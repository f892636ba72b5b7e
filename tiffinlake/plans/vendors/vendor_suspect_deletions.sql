-- uses: vendor_versions
SELECT vendor_id, valid_from AS deleted_at, valid_to AS restored_at, count(*) AS delivered_orders,
       coalesce(sum(subtotal_amount), 0)::DECIMAL(28, 4) AS order_value, max(created_at) AS last_order_at
FROM vendor_versions JOIN app_orders USING (vendor_id)
WHERE NOT is_active AND delivered_at IS NOT NULL AND created_at >= valid_from AND (created_at >= valid_to) IS NOT TRUE
GROUP BY vendor_id, valid_from, valid_to
