-- uses: exact_service_days, timed_calls, model_stops
SELECT if(source = 'legacy', 'current', 'new') AS source, day_of_week AS service_id, service_window, stop_code,
       count(*) AS n_stop_times
FROM (SELECT DISTINCT * FROM timed_calls)
JOIN (
    SELECT trip_id, source, day_of_week FROM trips JOIN exact_service_days USING (service_id)
    UNION
    SELECT trip_id, if(service_id LIKE '%-1%', 'revised', 'legacy'), 'weekday'
    FROM trips
    SEMI JOIN forced_trips ON representative_trip_id = trip_id
    ANTI JOIN exact_service_days USING (service_id)
    WHERE route_id SIMILAR TO '30[1-4](-1)?'
) USING (trip_id)
LEFT JOIN model_stops USING (stop_id)
GROUP BY 1, 2, 3, 4
