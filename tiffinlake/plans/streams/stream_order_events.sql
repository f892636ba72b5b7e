-- uses: order_events_audit
FROM order_events_audit
