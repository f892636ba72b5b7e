-- uses: first_month_outcomes
SELECT date_trunc('month', onboarding_date)::DATE AS onboarding_month, vehicle_type, count(*) AS drivers,
       count(*) FILTER (churned) AS churned_drivers, avg(churned::INTEGER) AS churn_rate,
       avg(active_days) FILTER (churned) AS avg_active_days_churned,
       avg(active_days) FILTER (NOT churned) AS avg_active_days_retained
FROM first_month_outcomes
GROUP BY ALL
