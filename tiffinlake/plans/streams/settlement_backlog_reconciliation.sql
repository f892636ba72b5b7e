-- uses: settlement_facts, settlement_load_once, refund_links, settlement_amount_match
SELECT source_file, source_row_number, ingested_at, reference_clean, is_refund, net_amount,
       CASE WHEN lines.order_id IS NOT NULL THEN 'ORDER_ARRIVED'
            WHEN refund_links.order_id IS NOT NULL THEN 'REFUND_TRACED'
            WHEN proposed_order_id IS NOT NULL THEN 'PROPOSED' ELSE 'OPEN' END AS resolution,
       coalesce(lines.order_id, refund_links.order_id, proposed_order_id) AS order_id,
       if(lines.order_id IS NULL, DATE '2025-03-10' - ingested_at::DATE, NULL)::INTEGER AS days_open
FROM settlement_facts AS lines
SEMI JOIN settlement_load_once USING (source_file, source_row_number, ingested_at)
ANTI JOIN (FROM app_orders WHERE created_at <= '2025-02-24 02:00:00+00') USING (order_id)
LEFT JOIN refund_links USING (source_file, source_row_number, ingested_at)
LEFT JOIN settlement_amount_match USING (source_file, source_row_number, ingested_at)
