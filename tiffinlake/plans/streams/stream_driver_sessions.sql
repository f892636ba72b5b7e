-- uses: stream_gps_dedup
WITH paused AS (
    SELECT *, ping_ts > lag(ping_ts) OVER (PARTITION BY driver_id ORDER BY ping_ts) + INTERVAL 5 MINUTE AS after_pause
    FROM stream_gps_dedup
    WHERE driver_id IS NOT NULL
)
SELECT driver_id, min(ping_ts) AS session_start, max(ping_ts) AS session_end, count(*) AS ping_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY driver_id ORDER BY ping_ts) AS pauses FROM paused)
GROUP BY driver_id, pauses
