-- uses: order_event_times
SELECT order_id, vendor_id, date_diff('microsecond', cooking, ready) / 6e7 AS kitchen_time_minutes,
       date_diff('microsecond', arrived_at_vendor, picked_up) / 6e7 AS driver_wait_time_minutes,
       if(ready < arrived_at_vendor, 0, date_diff('microsecond', arrived_at_vendor, ready)) / 6e7
           AS wait_until_ready_minutes,
       (ready < cancelled) IS TRUE AS cancelled_after_food_prepared
FROM order_event_times
