-- uses: sampled_calls, model_stops
WITH visits AS (SELECT DISTINCT trip_id, stop_code FROM sampled_calls)
SELECT DISTINCT p.stop_code AS focus_stop_code, q.stop_code, stop_name
FROM visits p
JOIN visits q ON q.trip_id = p.trip_id AND q.stop_code <> p.stop_code
JOIN model_stops ON model_stops.stop_code = q.stop_code
