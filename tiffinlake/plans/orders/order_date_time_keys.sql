SELECT order_id, strftime(created_at, '%Y%m%d')::INTEGER AS created_date_id,
       strftime(created_at, '%H%M%S')::INTEGER AS created_time_id, hour(created_at)::INTEGER AS hour,
       minute(created_at)::INTEGER AS minute, second(created_at)::INTEGER AS second,
       ['NIGHT', 'MORNING', 'AFTERNOON', 'EVENING'][1 + hour(created_at) // 6] AS part_of_day
FROM app_orders
