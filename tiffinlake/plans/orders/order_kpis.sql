-- uses: order_totals
SELECT ['DAY', 'MONTH', 'ALL'][1 + grouping(day) + grouping(month)] AS period_level,
       coalesce(day, month) AS period_start, count(*) AS total_orders,
       coalesce(sum(app_total_amount), 0)::DECIMAL(28, 4) AS gross_app_revenue, count(delivered_at) AS delivered_orders,
       count(*) FILTER (delivered_at > created_at + INTERVAL 45 MINUTE) AS late_orders,
       late_orders / nullif(delivered_orders, 0) AS late_delivery_rate
FROM (SELECT *, created_at::DATE AS day, date_trunc('month', created_at)::DATE AS month FROM order_totals)
GROUP BY ROLLUP (month, day)
