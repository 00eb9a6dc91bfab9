-- Which trips call at which uncoded stops.
-- uses: stop_times_for_stop
SELECT DISTINCT stop_id AS focus_stop_id, trip_id FROM stop_times_for_stop
