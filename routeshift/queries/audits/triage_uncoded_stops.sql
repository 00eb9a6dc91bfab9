SELECT stop_id, stop_name, count(trip_id) AS n_calls, count(DISTINCT trip_id) AS n_trips,
       coalesce(bool_and(stop_sequence = 1), false) AS likely_layup
FROM stops LEFT JOIN stop_times USING (stop_id)
WHERE stop_code IS NULL
GROUP BY ALL
