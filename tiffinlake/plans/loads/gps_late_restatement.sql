-- uses: gps_dedup
WITH arrivals AS (
    SELECT ingested_at::DATE AS load_date, event_date, count(*) AS pings_added,
           (sum(pings_added) OVER (PARTITION BY event_date ORDER BY load_date))::BIGINT AS pings_after
    FROM gps_dedup
    GROUP BY load_date, event_date
)
SELECT load_date, event_date, pings_after - pings_added AS pings_before, pings_added, pings_after,
       event_date < load_date AS is_late
FROM arrivals
WHERE load_date >= DATE '2025-03-07'
