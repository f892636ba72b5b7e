-- uses: gps_dedup, order_event_times
SELECT order_id, driver_id, vendor_id, accepted AS accepted_ts,
       (SELECT coalesce(list({'ts': ping_ts, 'lat': latitude::DOUBLE, 'lon': longitude::DOUBLE}
                             ORDER BY ping_ts, latitude NULLS FIRST, longitude NULLS FIRST), [])
        FROM gps_dedup AS ping
        WHERE ping.driver_id = timed.driver_id AND ping_ts >= accepted
          AND ping_ts < accepted + INTERVAL 10 MINUTE) AS trail
FROM order_event_times AS timed
WHERE driver_id IS NOT NULL AND accepted IS NOT NULL
