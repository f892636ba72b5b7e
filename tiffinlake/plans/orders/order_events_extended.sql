SELECT md5(concat_ws('|', order_id, status, strftime(status_ts, '%Y-%m-%d %H:%M:%S.%f'), event_source)) AS event_id,
       *, NULL::TIMESTAMPTZ AS ingested_at, NULL::VARCHAR AS source_file
FROM (SELECT order_id,
             unnest(['PLACED', 'ACCEPTED', 'ARRIVED_AT_VENDOR', 'PICKED_UP', 'DELIVERED', 'CANCELLED']) AS status,
             unnest([created_at, accepted_at, arrived_at_vendor_at, picked_up_at, delivered_at, cancelled_at])
                 AS status_ts,
             'derived_from_orders' AS event_source
      FROM app_orders)
WHERE status_ts IS NOT NULL
