-- uses: dropped_trips
SELECT route_id, count(*) AS n_trips, max(n_stranded_stops) AS max_stranded_stops FROM dropped_trips GROUP BY ALL
