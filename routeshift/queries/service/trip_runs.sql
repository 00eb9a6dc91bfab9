-- Every sampled trip that has calls, under each of its labels, with its public route, times and length.
-- uses: model_trips, timed_calls, stop_vectors
SELECT source, service_id, regexp_extract(route_id, '(?s)^(.*?)(-350|-354)?(-1)?$', 1) AS route_id,
       start_s, end_s, coalesce(km, 0) AS km
FROM model_trips
JOIN (
    SELECT trip_id,
           first(arrival_s ORDER BY stop_sequence, arrival_s) FILTER (arrival_s IS NOT NULL) AS start_s,
           last(arrival_s ORDER BY stop_sequence, arrival_s) FILTER (arrival_s IS NOT NULL) AS end_s
    FROM timed_calls GROUP BY 1
) USING (trip_id)
LEFT JOIN (
    SELECT trip_id, sum(2 * 6371 * asin(list_distance(vector, previous) / 2)) AS km
    FROM (
        SELECT *, lag(vector) OVER (PARTITION BY trip_id ORDER BY stop_sequence, stop_id) AS previous
        FROM (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times) JOIN stop_vectors USING (stop_id)
        WHERE vector IS NOT NULL AND (stop_lat != 0 OR stop_lon != 0)
    ) GROUP BY 1
) USING (trip_id)
