-- The stations before name fixes.
-- uses: model_stops, sampled_calls
SELECT DISTINCT ON (stop_code)
       stop_code, stop_id AS stop_id_normalized, stop_name AS stop_name_normalized,
       stop_lat AS stop_lat_normalized, stop_lon AS stop_lon_normalized
FROM model_stops JOIN (SELECT stop_id, count(*) AS calls FROM sampled_calls GROUP BY 1) USING (stop_id)
WHERE stop_code IS NOT NULL
ORDER BY stop_code, calls DESC, stop_id
