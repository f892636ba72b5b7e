-- uses: gps_clean
SELECT driver_id, event_date, sum(copies)::BIGINT AS received_rows, count(*) AS unique_pings,
       sum(copies - 1)::BIGINT AS duplicate_rows, max(copies) AS max_copies
FROM (SELECT driver_id, event_date, ping_ts, round(latitude, 5), round(longitude, 5), count(*) AS copies
      FROM gps_clean GROUP BY ALL)
GROUP BY ALL
