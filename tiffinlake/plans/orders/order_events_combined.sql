-- uses: order_events_audit, order_events_extended
FROM order_events_audit
UNION ALL
FROM order_events_extended ANTI JOIN order_events_audit USING (order_id, status)
