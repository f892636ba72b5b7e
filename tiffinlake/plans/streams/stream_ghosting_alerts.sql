-- uses: stream_gps_dedup, order_event_times
WITH trails AS (
    SELECT order_id, driver_id, accepted AS accepted_ts,
           (SELECT coalesce(list({'lat': latitude_rounded::DOUBLE, 'lon': longitude_rounded::DOUBLE}
                                 ORDER BY ping_ts, latitude_rounded NULLS FIRST, longitude_rounded NULLS FIRST), [])
            FROM stream_gps_dedup AS ping
            WHERE ping.driver_id = timed.driver_id AND ping_ts >= accepted
              AND ping_ts < accepted + INTERVAL 10 MINUTE) AS trail
    FROM order_event_times AS timed
    WHERE driver_id IS NOT NULL AND accepted IS NOT NULL
)
SELECT order_id, driver_id, accepted_ts, len(trail) AS ping_count,
       if(ping_count < 2, 0, 2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
       ))) AS movement_meters,
       ['NO_GPS_AFTER_ACCEPTED', 'ONLY_ONE_GPS_PING', 'LOW_MOVEMENT_<=50M'][1 + least(ping_count, 2)] AS ghosting_status
FROM (SELECT *, trail[1] AS a, trail[-1] AS b FROM trails)
WHERE movement_meters <= 50
