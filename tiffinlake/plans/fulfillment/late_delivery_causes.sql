-- uses: order_event_times, vendor_geo_areas
WITH stages AS (
    SELECT geo_area_id, if(is_mapped, neighborhood_canonical, NULL) AS neighborhood_canonical,
           delivered > placed + INTERVAL 45 MINUTE AS is_late,
           date_diff('microsecond', placed, accepted) / 6e7 AS dispatch,
           date_diff('microsecond', accepted, picked_up) / 6e7 AS pickup,
           date_diff('microsecond', picked_up, delivered) / 6e7 AS travel
    FROM order_event_times LEFT JOIN vendor_geo_areas USING (vendor_id)
    WHERE placed <= accepted AND accepted <= picked_up AND picked_up <= delivered
), areas AS (
    SELECT geo_area_id, neighborhood_canonical, count(*) AS measured_orders, count(*) FILTER (is_late) AS late_orders,
           avg(dispatch) FILTER (is_late) - avg(dispatch) FILTER (NOT is_late) AS excess_dispatch_minutes,
           avg(pickup) FILTER (is_late) - avg(pickup) FILTER (NOT is_late) AS excess_pickup_minutes,
           avg(travel) FILTER (is_late) - avg(travel) FILTER (NOT is_late) AS excess_travel_minutes
    FROM stages
    GROUP BY geo_area_id, neighborhood_canonical
)
SELECT *, CASE greatest(excess_dispatch_minutes, excess_pickup_minutes, excess_travel_minutes)
               WHEN excess_dispatch_minutes THEN 'dispatch' WHEN excess_pickup_minutes THEN 'pickup'
               WHEN excess_travel_minutes THEN 'travel' END AS main_cause
FROM areas
