-- uses: gps_dedup, driver_ghosting
WITH trails AS (
    SELECT order_id,
           (SELECT coalesce(list({'lat': latitude::DOUBLE, 'lon': longitude::DOUBLE}
                                 ORDER BY ping_ts, latitude NULLS FIRST, longitude NULLS FIRST), [])
            FROM gps_dedup AS ping
            WHERE ping.driver_id = assessed.driver_id AND ingested_at < TIMESTAMPTZ '2025-03-09 00:00:00+00'
              AND ping_ts >= accepted_ts AND ping_ts < accepted_ts + INTERVAL 10 MINUTE) AS trail
    FROM driver_ghosting AS assessed
    WHERE accepted_ts < TIMESTAMPTZ '2025-03-09 00:00:00+00'
), earlier AS (
    SELECT order_id, len(trail) AS ping_count_before,
           2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
           )) AS meters,
           CASE ping_count_before WHEN 0 THEN 'NO_GPS_AFTER_ACCEPTED' WHEN 1 THEN 'ONLY_ONE_GPS_PING'
                ELSE if(meters <= 50, 'LOW_MOVEMENT_<=50M', 'MOVED') END AS ghosting_status_before
    FROM (SELECT *, trail[1] AS a, trail[-1] AS b FROM trails)
)
SELECT order_id, driver_id, accepted_ts, ping_count, ghosting_status, ping_count_before, ghosting_status_before,
       CASE ping_count = ping_count_before WHEN true THEN 'UNCHANGED' WHEN false THEN 'UPDATED' ELSE 'INSERTED' END
           AS merge_action
FROM driver_ghosting LEFT JOIN earlier USING (order_id)
