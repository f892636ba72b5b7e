-- uses: driver_ghosting
FROM driver_ghosting
UNION ALL BY NAME
SELECT order_id, driver_id, 0 AS ping_count, 0 AS movement_meters, 'NO_ACCEPTED_EVENT' AS ghosting_status
FROM app_orders ANTI JOIN driver_ghosting USING (order_id)
WHERE driver_id IS NOT NULL
