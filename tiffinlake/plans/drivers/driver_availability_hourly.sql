-- uses: gps_dedup
SELECT time_bucket(INTERVAL 1 HOUR, ping_ts) AS hour_ts, driver_id, count(*) AS ping_count,
       min(ping_ts) AS first_ping_ts, max(ping_ts) AS last_ping_ts, true AS is_active_in_hour
FROM gps_dedup
GROUP BY ALL
