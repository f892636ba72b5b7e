SELECT DISTINCT ON (order_id, status, status_ts)
       md5(concat_ws('|', order_id, status, strftime(status_ts, '%Y-%m-%d %H:%M:%S.%f'), 'audit_log')) AS event_id,
       order_id, status, status_ts, 'audit_log' AS event_source, ingested_at, source_file
FROM order_status_audit
WHERE COLUMNS(['order_id', 'status', 'status_ts']) IS NOT NULL
ORDER BY ingested_at, source_file
