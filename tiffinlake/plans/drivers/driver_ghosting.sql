-- uses: acceptance_windows
SELECT order_id, driver_id, accepted_ts, len(trail) AS ping_count, a.ts AS first_ping_ts, b.ts AS last_ping_ts,
       if(ping_count < 2, 0, 2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
       ))) AS movement_meters,
       CASE ping_count WHEN 0 THEN 'NO_GPS_AFTER_ACCEPTED' WHEN 1 THEN 'ONLY_ONE_GPS_PING'
            ELSE if(movement_meters <= 50, 'LOW_MOVEMENT_<=50M', 'MOVED') END AS ghosting_status,
       ghosting_status <> 'MOVED' AS is_ghosting_candidate
FROM (SELECT *, trail[1] AS a, trail[-1] AS b FROM acceptance_windows)
