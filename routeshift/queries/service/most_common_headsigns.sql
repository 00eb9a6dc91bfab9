-- uses: headsign_counts
SELECT source, route_id, direction_id,
       min(trip_headsign) FILTER (headsign_rank = 1) AS most_common_headsign, sum(n_trips)::BIGINT AS total_trips
FROM headsign_counts
GROUP BY ALL
