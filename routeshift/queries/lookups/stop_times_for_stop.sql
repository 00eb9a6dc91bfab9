SELECT stop_times.* FROM stop_times JOIN stops USING (stop_id) WHERE stop_code IS NULL
