-- uses: stations_by_source
SELECT source, stop_id, stop_id_normalized, stop_code, stop_name, stop_lat, stop_lon
FROM stop_versions JOIN stations_by_source USING (source, stop_code)
