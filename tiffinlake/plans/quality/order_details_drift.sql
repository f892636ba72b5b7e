WITH RECURSIVE documents AS (
    SELECT order_id, created_at, try_cast(order_details AS JSON) AS document FROM app_orders
), walked(order_id, created_at, json_path, node) AS (
    SELECT order_id, created_at, '$', if(json_type(document) = 'OBJECT', document, NULL) FROM documents
    UNION ALL
    SELECT order_id, created_at, json_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM walked, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT json_path,
       CASE WHEN node IS NULL THEN 'unreadable' WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT order_id) AS order_count, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM walked
GROUP BY ALL
