-- uses: model_trips
SELECT source, route_id, direction_id, count(trip_id) AS n_trips FROM model_trips GROUP BY ALL
