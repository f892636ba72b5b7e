-- uses: gps_clean
FROM gps_clean
