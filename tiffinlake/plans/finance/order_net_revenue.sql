-- uses: order_profitability
SELECT *, (net_revenue_provisional - driver_payout_amount - driver_surge_bonus_amount)::DECIMAL(28, 4) AS net_revenue
FROM (SELECT order_id, order_value_app, app_total_amount, (non_refund_settlement_lines > 0) IS TRUE AS is_settled,
             net_revenue_provisional, coalesce(sum(driver_payout_amount), 0)::DECIMAL(28, 4) AS driver_payout_amount,
             coalesce(sum(driver_surge_bonus_amount), 0)::DECIMAL(28, 4) AS driver_surge_bonus_amount
      FROM order_profitability LEFT JOIN (SELECT DISTINCT * FROM driver_payouts) USING (order_id)
      GROUP BY ALL)
