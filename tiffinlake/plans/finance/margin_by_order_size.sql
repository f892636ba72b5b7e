-- uses: order_net_revenue
SELECT CASE WHEN order_value_app >= 100 THEN '100+' WHEN order_value_app >= 50 THEN '50-100'
            WHEN order_value_app >= 20 THEN '20-50' WHEN order_value_app < 20 THEN '<20'
            ELSE 'UNKNOWN' END AS value_band,
       count(*) AS total_orders, count(*) FILTER (is_settled) AS settled_orders,
       coalesce(sum(net_revenue) FILTER (is_settled), 0)::DECIMAL(28, 4) AS total_net_revenue,
       avg(net_revenue) FILTER (is_settled) AS avg_net_revenue,
       count(*) FILTER (is_settled AND net_revenue < 0) AS loss_orders,
       loss_orders / nullif(settled_orders, 0) AS loss_share
FROM order_net_revenue
GROUP BY value_band
