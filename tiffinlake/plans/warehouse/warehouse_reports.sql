-- uses: vendor_wait_ranking, late_rate_by_neighborhood, repeat_ghosters, prepared_food_waste, margin_by_order_size
-- uses: settlement_discrepancies, unrecovered_refunds, surge_subsidy_weekly, month1_retention, cuisine_trends
-- uses: time_to_first_order, top_customers, order_kpis, kitchen_metrics, dispatch_metrics, driver_daily_activity
-- uses: late_ping_volume, settlement_kpis
WITH totals(report_name, row_count, total) AS (
    SELECT 'vendor_wait_ranking', count(*), sum(measured_orders)::DECIMAL(38, 4)
    FROM vendor_wait_ranking
    UNION ALL SELECT 'late_rate_by_neighborhood', count(*), sum(late_orders)::DECIMAL(38, 4)
    FROM late_rate_by_neighborhood
    UNION ALL SELECT 'repeat_ghosters', count(*), sum(ghosted_orders)::DECIMAL(38, 4)
    FROM repeat_ghosters
    UNION ALL SELECT 'prepared_food_waste', count(*), sum(wasted_order_value)::DECIMAL(38, 4)
    FROM prepared_food_waste
    UNION ALL SELECT 'margin_by_order_size', count(*), sum(total_net_revenue)::DECIMAL(38, 4)
    FROM margin_by_order_size
    UNION ALL SELECT 'settlement_discrepancies', count(*), sum(gross_discrepancy)::DECIMAL(38, 4)
    FROM settlement_discrepancies
    UNION ALL SELECT 'unrecovered_refunds', count(*), sum(unrecovered_amount)::DECIMAL(38, 4)
    FROM unrecovered_refunds
    UNION ALL SELECT 'surge_subsidy_weekly', count(*), sum(net_subsidy)::DECIMAL(38, 4)
    FROM surge_subsidy_weekly
    UNION ALL SELECT 'month1_retention', count(*), sum(retained_customers)::DECIMAL(38, 4)
    FROM month1_retention
    UNION ALL SELECT 'cuisine_trends', count(*), sum(orders_month_3)::DECIMAL(38, 4)
    FROM cuisine_trends
    UNION ALL SELECT 'time_to_first_order', count(*), sum(never_ordered)::DECIMAL(38, 4)
    FROM time_to_first_order
    UNION ALL SELECT 'top_customers', count(*), sum(lifetime_value)::DECIMAL(38, 4)
    FROM top_customers
    UNION ALL SELECT 'order_kpis', count(*), sum(gross_app_revenue)::DECIMAL(38, 4)
    FROM order_kpis
    UNION ALL SELECT 'kitchen_metrics', count(*), sum(cancelled_after_prep)::DECIMAL(38, 4)
    FROM kitchen_metrics
    UNION ALL SELECT 'dispatch_metrics', count(*), sum(ghosted)::DECIMAL(38, 4)
    FROM dispatch_metrics
    UNION ALL SELECT 'driver_daily_activity', count(*), sum(ping_count)::DECIMAL(38, 4)
    FROM driver_daily_activity
    UNION ALL SELECT 'late_ping_volume', count(*), sum(late_pings)::DECIMAL(38, 4)
    FROM late_ping_volume
    UNION ALL SELECT 'settlement_kpis', count(*), sum(net_settled_revenue)::DECIMAL(38, 4)
    FROM settlement_kpis
)
SELECT report_name, row_count, coalesce(total, 0) AS control_total FROM totals
