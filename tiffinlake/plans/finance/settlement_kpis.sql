-- uses: settlement_facts
SELECT date_trunc('week', settlement_date)::DATE AS week_start_date, count(*) AS line_count,
       count(*) FILTER (match_status = 'MATCHED') AS matched_lines, matched_lines / line_count AS settlement_match_rate,
       coalesce(sum(net_amount) FILTER (NOT is_refund), 0)::DECIMAL(28, 4) AS net_settled_revenue,
       abs(coalesce(sum(net_amount) FILTER (is_refund), 0)::DECIMAL(28, 4)) AS refund_amount
FROM settlement_facts
GROUP BY week_start_date
