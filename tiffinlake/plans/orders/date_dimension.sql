SELECT strftime(day, '%Y%m%d')::INTEGER AS date_id, day::DATE AS calendar_date, isodow(day)::INTEGER AS day_of_week,
       week(day)::INTEGER AS week, month(day)::INTEGER AS month, quarter(day)::INTEGER AS quarter,
       year(day)::INTEGER AS year, isodow(day) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)) AS day
      FROM app_orders)
