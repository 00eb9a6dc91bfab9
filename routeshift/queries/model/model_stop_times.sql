-- uses: sampled_calls
SELECT * EXCLUDE (arrival_s, direction_id, trip_headsign, route_id, published) FROM sampled_calls
