-- uses: dated_calendar, dated_exceptions, stop_vectors, timed_calls
SELECT 'bad_date_range' AS rule_name, count(*) AS n_bad FROM dated_calendar WHERE (start_date <= end_date) IS NOT TRUE
UNION ALL
SELECT 'bad_exception', count(*) FROM dated_exceptions WHERE date IS NULL OR coalesce(exception_type, 0) NOT IN (1, 2)
UNION ALL
SELECT 'bad_position', count(*) FROM stop_vectors WHERE vector IS NULL
UNION ALL
SELECT 'unknown_service', count(*)
FROM trips ANTI JOIN calendar USING (service_id) ANTI JOIN calendar_dates USING (service_id)
UNION ALL
SELECT 'unknown_trip', count(*) FROM stop_times WHERE trip_id NOT IN (SELECT trip_id FROM trips)
UNION ALL
SELECT 'unknown_stop', count(*) FROM stop_times WHERE stop_id NOT IN (SELECT stop_id FROM stops)
UNION ALL
SELECT 'bad_time', count(arrival_time) - count(arrival_s) FROM timed_calls
UNION ALL
SELECT 'repeated_row', count(*) - count(DISTINCT c) FROM stop_times c
UNION ALL
SELECT 'conflicting_sequence', count(*)
FROM (SELECT 1 FROM stop_times c GROUP BY trip_id, stop_sequence HAVING count(DISTINCT c) > 1)
UNION ALL
SELECT 'backward_trip', count(DISTINCT a.trip_id)
FROM timed_calls a
JOIN timed_calls b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence AND a.arrival_s > b.arrival_s
