-- uses: settlement_facts, settlement_load_once
SELECT source_file, ingested_at, count(*) AS line_count,
       count(*) FILTER (match_status = 'MATCHED') AS matched_lines,
       count(*) FILTER (match_status = 'NO_REFERENCE') AS no_reference_lines,
       count(*) FILTER (match_status = 'NO_ORDER_MATCH') AS no_order_lines,
       count(*) - count(net_amount) AS unreadable_net_lines,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS total_net,
       coalesce(sum(net_amount) FILTER (match_status = 'MATCHED'), 0)::DECIMAL(28, 4) AS matched_net,
       coalesce(sum(net_amount) FILTER (match_status <> 'MATCHED'), 0)::DECIMAL(28, 4) AS unmatched_net,
       count(*) - count(occurrence) AS resent_lines,
       coalesce(sum(net_amount) FILTER (occurrence IS NULL), 0)::DECIMAL(28, 4) AS resent_net
FROM settlement_facts LEFT JOIN settlement_load_once USING (source_file, source_row_number, ingested_at)
GROUP BY source_file, ingested_at
