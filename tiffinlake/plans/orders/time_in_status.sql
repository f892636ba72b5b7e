-- uses: order_events_audit
SELECT order_id, (row_number() OVER history)::INTEGER AS event_number, status, status_ts,
       lead(status) OVER history AS next_status,
       (epoch_us(lead(status_ts) OVER history) - epoch_us(status_ts)) / 6e7 AS minutes_in_status
FROM order_events_audit
WINDOW history AS (
    PARTITION BY order_id
    ORDER BY status_ts, list_position(['PLACED', 'ACCEPTED', 'COOKING', 'ARRIVED_AT_VENDOR', 'READY', 'PICKED_UP',
                                       'DELIVERED', 'CANCELLED'], status) NULLS LAST, status)
