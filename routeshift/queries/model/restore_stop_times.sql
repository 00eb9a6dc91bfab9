-- uses: tagged_calls
SELECT DISTINCT * EXCLUDE (arrival_s, direction_id, trip_headsign, route_id, published) FROM tagged_calls
