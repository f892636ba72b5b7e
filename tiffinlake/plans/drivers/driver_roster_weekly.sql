-- uses: driver_scorecard_weekly
WITH roster AS (
    SELECT driver_id, unnest(generate_series(date_trunc('week', onboarding_date), DATE '2025-03-10',
                                             INTERVAL 7 DAY))::DATE AS week_start_date
    FROM app_drivers
    WHERE onboarding_date <= DATE '2025-03-10'
)
FROM driver_scorecard_weekly
UNION ALL
SELECT driver_id, week_start_date, 0, 0, 0, 0, NULL, 'INACTIVE'
FROM roster ANTI JOIN driver_scorecard_weekly USING (driver_id, week_start_date)
