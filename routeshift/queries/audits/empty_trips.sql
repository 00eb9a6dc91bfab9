SELECT * FROM trips t WHERE NOT EXISTS (SELECT 1 FROM stop_times c WHERE c.trip_id = t.trip_id)
