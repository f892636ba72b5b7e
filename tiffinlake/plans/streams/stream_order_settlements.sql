-- uses: settlement_facts, settlement_load_once
SELECT order_id, coalesce(sum(net_amount) FILTER (NOT is_refund), 0)::DECIMAL(28, 4) AS settled_net_amount,
       coalesce(sum(net_amount) FILTER (is_refund), 0)::DECIMAL(28, 4) AS refund_net_amount,
       count(*) AS matched_settlement_lines, max(ingested_at) AS last_ingested_at
FROM settlement_facts SEMI JOIN settlement_load_once USING (source_file, source_row_number, ingested_at)
WHERE order_id IS NOT NULL
GROUP BY order_id
