-- uses: model_trips, trip_stats
SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY source, service_id, trip_start, trip_id)::INT AS trip_order
FROM model_trips JOIN (SELECT trip_id, n_stops, trip_start FROM trip_stats) USING (trip_id)
