-- uses: refund_links
WITH per_order AS (
    SELECT order_id, count(*) AS lines, coalesce(sum(abs(refund_net_amount)), 0) AS refunded,
           (SELECT coalesce(sum(recovered_amount), 0) FROM (SELECT DISTINCT * FROM refund_clawbacks) AS clawback
            WHERE clawback.order_id = refund_links.order_id) AS recovered
    FROM refund_links
    GROUP BY order_id
)
SELECT vendor_id, sum(lines)::BIGINT AS refund_lines, sum(refunded)::DECIMAL(28, 4) AS refunded_amount,
       sum(recovered)::DECIMAL(28, 4) AS recovered_amount,
       sum(greatest(refunded - recovered, 0))::DECIMAL(28, 4) AS unrecovered_amount
FROM per_order LEFT JOIN app_orders USING (order_id)
GROUP BY vendor_id
