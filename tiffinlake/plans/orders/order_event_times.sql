-- uses: order_events_audit
SELECT *
FROM app_orders LEFT JOIN (
    PIVOT order_events_audit
    ON status IN ('PLACED', 'ACCEPTED', 'COOKING', 'ARRIVED_AT_VENDOR', 'READY', 'PICKED_UP', 'DELIVERED', 'CANCELLED')
    USING min(status_ts) GROUP BY order_id
) USING (order_id)
