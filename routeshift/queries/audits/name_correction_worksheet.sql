-- uses: busiest_platforms, model_stops
SELECT 'revised-2025-04' AS source, p.* EXCLUDE (stop_lat_normalized, stop_lon_normalized), '' AS stop_name_corrected
FROM busiest_platforms p
WHERE EXISTS (SELECT 1 FROM model_stops s WHERE s.stop_code = p.stop_code AND s.stop_id <> p.stop_id_normalized)
