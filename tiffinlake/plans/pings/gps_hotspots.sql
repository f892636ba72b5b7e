-- uses: located_pings
WITH RECURSIVE gridded AS (
    SELECT driver_id, floor(latitude::DECIMAL(30, 15) * 1000)::INTEGER AS y,
           floor(longitude::DECIMAL(30, 15) * 1000)::INTEGER AS x
    FROM located_pings
), dense AS (
    SELECT y, x FROM gridded GROUP BY y, x QUALIFY count(*) >= 4 * avg(count(*)) OVER ()
), reachable(y, x, from_y, from_x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT dense.y, dense.x, from_y, from_x
    FROM reachable JOIN dense ON abs(dense.y - reachable.y) <= 1 AND abs(dense.x - reachable.x) <= 1
), anchored AS (
    SELECT y, x, min([from_y, from_x]) AS anchor FROM reachable GROUP BY y, x
)
SELECT anchor[1] AS anchor_lat_cell, anchor[2] AS anchor_lon_cell, count(DISTINCT (y, x)) AS cell_count,
       count(*) AS ping_count, count(DISTINCT driver_id) AS driver_count
FROM gridded JOIN anchored USING (y, x)
GROUP BY anchor
