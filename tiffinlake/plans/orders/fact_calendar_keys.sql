-- uses: order_events_audit, driver_assignment_facts, gps_dedup, settlement_facts, date_dimension
WITH instants(fact_name, day, instant) AS (
    SELECT 'order_events_audit', status_ts::DATE, status_ts FROM order_events_audit
    UNION ALL SELECT 'driver_assignment_facts', assigned_ts::DATE, assigned_ts FROM driver_assignment_facts
    UNION ALL SELECT 'gps_dedup', event_date, ping_ts FROM gps_dedup
    UNION ALL SELECT 'settlement_facts', settlement_date, NULL FROM settlement_facts
), parts AS (
    SELECT fact_name, strftime(day, '%Y%m%d')::INTEGER AS date_id,
           ['NIGHT', 'MORNING', 'AFTERNOON', 'EVENING'][1 + hour(instant) // 6] AS part_of_day, count(*) AS fact_rows,
           min(strftime(instant, '%H%M%S'))::INTEGER AS first_time_id,
           max(strftime(instant, '%H%M%S'))::INTEGER AS last_time_id
    FROM instants
    GROUP BY ALL
)
SELECT parts.*, calendar_date IS NOT NULL AS in_calendar FROM parts LEFT JOIN date_dimension USING (date_id)
