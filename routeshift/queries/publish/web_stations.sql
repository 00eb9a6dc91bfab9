-- uses: model_stations, stop_wards
SELECT s.* EXCLUDE (stop_id_normalized), w.ward_number
FROM model_stations s JOIN stop_wards w ON w.stop_id = s.stop_id_normalized
