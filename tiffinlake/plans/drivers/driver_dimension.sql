-- uses: gps_clean
WITH seen AS (
    SELECT *, (SELECT max(event_date) FROM gps_clean
               WHERE gps_clean.driver_id = app_drivers.driver_id
                 AND event_date <= DATE '2025-03-10') AS last_active_date
    FROM app_drivers
)
SELECT *, if(DATE '2025-03-10' - coalesce(last_active_date, onboarding_date) >= 28,
             coalesce(last_active_date, onboarding_date) + 28, NULL) AS churn_date,
       churn_date IS NULL AS is_active
FROM seen
