-- uses: route_trip_details
SELECT source, service_id, route_id, direction_id, trip_start, count(*) AS n_trips,
       count(DISTINCT service_id_original) AS n_services, list(trip_id ORDER BY trip_id) AS trip_ids
FROM route_trip_details
WHERE trip_start IS NOT NULL
GROUP BY ALL
HAVING n_trips > 1
