-- uses: gps_dedup
SELECT *, {'lat': latitude::DOUBLE, 'lon': longitude::DOUBLE} AS place
FROM gps_dedup
WHERE driver_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
