WITH entries AS (
    SELECT *, try_cast(line_text AS JSON) AS parsed, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS entry,
           try_cast(regexp_extract(entry ->> 'ping_ts',
               '^ *(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?) *$', 1) AS TIMESTAMPTZ)
               AS ping_ts
    FROM landing_lines
    WHERE feed = 'gps' AND trim(line_text, ' ') <> ''
)
SELECT source_file, line_number AS source_row_number, ingested_at,
       CASE WHEN entry IS NULL THEN 'MALFORMED' WHEN ping_ts IS NULL THEN 'NO_TIMESTAMP' ELSE 'LOADED' END
           AS load_status,
       try_cast(regexp_extract(entry ->> 'driver_id', '^ *[+-]?\d+ *$') AS BIGINT) AS driver_id, ping_ts,
       try_cast(entry ->> 'latitude' AS DECIMAL(18, 15)) AS latitude,
       try_cast(entry ->> 'longitude' AS DECIMAL(18, 15)) AS longitude,
       try_cast(entry ->> 'battery_level' AS DECIMAL(7, 4)) AS battery_level, ping_ts::DATE AS event_date
FROM entries
