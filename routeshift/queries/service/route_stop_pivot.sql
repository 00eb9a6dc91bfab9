-- uses: route_trip_details
SELECT if(route_id LIKE '%-1', route_id[:-3], route_id) AS route_id, service_id,
       (sum(n_stops) FILTER (source = 'legacy'))::BIGINT AS n_stops_legacy,
       (sum(n_stops) FILTER (source = 'revised'))::BIGINT AS n_stops_revised
FROM route_trip_details
GROUP BY 1, 2
