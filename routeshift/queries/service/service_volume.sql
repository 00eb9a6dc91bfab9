-- uses: model_trips, sampled_calls
SELECT source, service_id, count(DISTINCT trip_id) AS n_trips, count(stop_id) AS n_stop_times
FROM model_trips LEFT JOIN sampled_calls USING (trip_id, source, service_id)
GROUP BY ALL
