-- uses: model_trips
SELECT *, row_number() OVER (PARTITION BY source, route_id, direction_id
                             ORDER BY -n_trips, trip_headsign)::INT AS headsign_rank
FROM (SELECT source, route_id, direction_id, trip_headsign, count(trip_id) AS n_trips FROM model_trips GROUP BY ALL)
