-- uses: acceptance_windows, driver_ghosting, pickups
SELECT order_id, driver_id, vendor_id, ghosting_status,
       2 * 6371000 * asin(sqrt(sin(radians(v.lat - a.lat) / 2) ** 2
           + sin(radians(v.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(v.lat))
       )) AS start_distance_meters,
       2 * 6371000 * asin(sqrt(sin(radians(v.lat - b.lat) / 2) ** 2
           + sin(radians(v.lon - b.lon) / 2) ** 2 * cos(radians(b.lat)) * cos(radians(v.lat))
       )) AS end_distance_meters,
       if(ping_count >= 2, end_distance_meters < start_distance_meters, NULL) AS moved_toward_pickup,
       is_ghosting_candidate OR moved_toward_pickup IS FALSE AS is_ghosting_refined
FROM driver_ghosting
JOIN (SELECT order_id, vendor_id, trail[1] AS a, trail[-1] AS b FROM acceptance_windows) USING (order_id)
LEFT JOIN pickups USING (vendor_id)
