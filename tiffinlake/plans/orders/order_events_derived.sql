-- uses: order_events_extended
FROM order_events_extended WHERE status IN ('PLACED', 'DELIVERED', 'CANCELLED')
