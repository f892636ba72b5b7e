-- uses: order_facts, order_totals, settlement_facts
WITH settled AS (
    SELECT order_id, coalesce(sum(net_amount) FILTER (NOT is_refund), 0)::DECIMAL(28, 4) AS settled_net_amount,
           coalesce(sum(net_amount) FILTER (is_refund), 0)::DECIMAL(28, 4) AS refund_net_amount,
           count(*) AS matched_settlement_lines, count_if(is_refund)::BIGINT AS refund_settlement_lines,
           count_if(NOT is_refund)::BIGINT AS non_refund_settlement_lines, sum(net_amount) AS net
    FROM settlement_facts
    GROUP BY order_id
)
SELECT order_facts.* EXCLUDE (promised_eta_minutes, is_cancelled, is_delivered, ingested_at, source_snapshot_date),
       app_total_amount, settled.* EXCLUDE (order_id, net),
       (app_total_amount - settled_net_amount)::DECIMAL(28, 4) AS app_vs_settlement_net_diff,
       coalesce(net, 0)::DECIMAL(28, 4) AS net_revenue_provisional
FROM order_facts JOIN order_totals USING (order_id) LEFT JOIN settled USING (order_id)
