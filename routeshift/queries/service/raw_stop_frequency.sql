-- uses: sampled_calls
SELECT source, service_id, service_window, stop_code, count(trip_id) AS n_stop_times
FROM sampled_calls
GROUP BY 1, 2, 3, 4
