-- uses: driver_scorecard_weekly
SELECT driver_id, count(high_week) AS high_ghosting_weeks, min(high_week) AS first_high_week,
       max(high_week) AS last_high_week, sum(orders_with_accepted_event)::BIGINT AS accepted_orders,
       sum(weeks.ghosted_orders)::BIGINT AS ghosted_orders, sum(weeks.ghosted_orders) / accepted_orders AS ghosting_rate
FROM (SELECT *, if(driver_week_status = 'HIGH_GHOSTING', week_start_date, NULL) AS high_week
      FROM driver_scorecard_weekly) AS weeks
GROUP BY driver_id
HAVING high_ghosting_weeks >= 2
