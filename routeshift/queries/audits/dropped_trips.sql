-- uses: unused_stops
SELECT trip_id, route_id, service_id, count(DISTINCT stop_id) AS n_stranded_stops
FROM trips JOIN stop_times USING (trip_id) JOIN unused_stops USING (stop_id)
GROUP BY ALL
