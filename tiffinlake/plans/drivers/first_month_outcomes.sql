-- uses: gps_clean
SELECT driver_id, onboarding_date, vehicle_type,
       count(DISTINCT event_date) FILTER (event_date - onboarding_date BETWEEN 0 AND 29) AS active_days,
       count(event_date) FILTER (event_date - onboarding_date BETWEEN 30 AND 57) = 0 AS churned
FROM app_drivers LEFT JOIN gps_clean USING (driver_id)
WHERE DATE '2025-03-10' - onboarding_date >= 58
GROUP BY ALL
