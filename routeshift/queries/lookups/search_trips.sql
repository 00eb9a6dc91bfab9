SELECT * FROM trips WHERE starts_with(route_id, '305')
