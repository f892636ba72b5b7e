-- uses: gps_clean
SELECT DISTINCT ON (driver_id, ping_ts, round(latitude, 5), round(longitude, 5))
       md5(concat_ws('|', driver_id, strftime(ping_ts, '%Y-%m-%d %H:%M:%S.%f'),
                     round(latitude, 5), round(longitude, 5))) AS ping_id, *
FROM gps_clean
ORDER BY ingested_at, source_file, source_row_number
