-- uses: timed_calls
SELECT trips.*, count(*) AS n_stops, lpad(arg_min(arrival_time, arrival_s), 8, '0') AS trip_start
FROM trips JOIN timed_calls USING (trip_id)
GROUP BY ALL
