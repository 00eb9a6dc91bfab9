-- uses: platform_usage_rank
SELECT source, stop_code, stop_id AS stop_id_normalized, stop_name AS stop_name_normalized,
       stop_lat AS stop_lat_normalized, stop_lon AS stop_lon_normalized
FROM platform_usage_rank
WHERE n_stops_rank = 1 AND stop_code IS NOT NULL
