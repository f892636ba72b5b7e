WITH trimmed AS (
    SELECT * REPLACE (trim(ping_ts, ' ') AS ping_ts) FROM gps_pings
), timed AS (
    SELECT *, try_cast(ping_ts AS TIMESTAMPTZ) AS instant
    FROM trimmed
    WHERE regexp_full_match(ping_ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
)
SELECT driver_id, instant AS ping_ts,
       try_cast(latitude AS DECIMAL(18, 15)) AS latitude, try_cast(longitude AS DECIMAL(18, 15)) AS longitude,
       try_cast(battery_level AS DECIMAL(7, 4)) AS battery_level,
       instant::DATE AS event_date, source_file, source_row_number, ingested_at
FROM timed
WHERE instant IS NOT NULL
