-- uses: dropped_trips
SELECT route_id, arrival_time, min(trip_id) AS representative_trip_id
FROM dropped_trips JOIN stop_times USING (trip_id)
WHERE stop_sequence = 1
GROUP BY ALL
