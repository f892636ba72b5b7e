-- uses: settlement_facts, order_totals
SELECT source_file, source_row_number, ingested_at, settlement_date, gross_amount, match_status,
       count(unpaid.order_id) AS candidate_orders,
       if(count(unpaid.order_id) = 1, min(unpaid.order_id), NULL) AS proposed_order_id
FROM settlement_facts
LEFT JOIN (FROM order_totals ANTI JOIN (FROM settlement_facts WHERE NOT is_refund) USING (order_id)) AS unpaid
  ON unpaid.app_total_amount = gross_amount AND settlement_date - created_at::DATE BETWEEN 0 AND 7
WHERE NOT is_refund AND match_status <> 'MATCHED'
GROUP BY ALL
