-- uses: gps_dedup
SELECT event_date, count(*) AS total_pings, count(*) FILTER (delay >= 1) AS late_pings,
       late_pings / total_pings AS late_share, greatest(max(delay), 0)::INTEGER AS max_days_late
FROM (SELECT event_date, ingested_at::DATE - event_date AS delay FROM gps_dedup)
GROUP BY event_date
