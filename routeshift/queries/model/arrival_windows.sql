-- uses: timed_calls
SELECT trip_id, stop_id, stop_sequence, arrival_time, arrival_s, arrival_time_frac, service_window FROM timed_calls
