SELECT * FROM stop_times c WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = c.trip_id)
