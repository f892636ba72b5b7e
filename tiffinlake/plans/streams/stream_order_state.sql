-- uses: order_events_audit
SELECT order_id, last(status ORDER BY event.status_ts, step) AS status_current, max(event.status_ts) AS status_ts,
       min(event.status_ts) AS first_event_ts, NOT bool_or(status IN ('DELIVERED', 'CANCELLED')) AS is_open
FROM (SELECT *, list_position(['PLACED', 'ACCEPTED', 'COOKING', 'ARRIVED_AT_VENDOR', 'READY', 'PICKED_UP',
                               'DELIVERED', 'CANCELLED'], status) AS step
      FROM order_events_audit) AS event
WHERE step IS NOT NULL
GROUP BY order_id
