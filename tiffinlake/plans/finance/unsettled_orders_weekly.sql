-- uses: order_totals, settlement_facts
SELECT date_trunc('week', delivered_at)::DATE AS week_start_date, count(*) AS unsettled_orders,
       coalesce(sum(app_total_amount), 0)::DECIMAL(28, 4) AS unsettled_amount,
       count(*) FILTER (age > 14) AS overdue_orders,
       coalesce(sum(app_total_amount) FILTER (age > 14), 0)::DECIMAL(28, 4) AS overdue_amount
FROM (SELECT *, DATE '2025-03-10' - delivered_at::DATE AS age FROM order_totals WHERE delivered_at IS NOT NULL)
ANTI JOIN (FROM settlement_facts WHERE NOT is_refund) USING (order_id)
GROUP BY week_start_date
