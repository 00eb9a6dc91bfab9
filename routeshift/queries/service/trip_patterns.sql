SELECT route_id, direction_id,
       row_number() OVER (PARTITION BY route_id, direction_id ORDER BY -count(*), min(trip_id))::INT AS pattern_rank,
       stop_ids, count(*) AS n_trips, min(trip_id) AS example_trip_id
FROM trips JOIN (
    SELECT trip_id, list(stop_id ORDER BY stop_sequence, stop_id) AS stop_ids
    FROM (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times)
    GROUP BY 1
) USING (trip_id)
GROUP BY route_id, direction_id, stop_ids
