-- Every call with its corrected code and, if sampled, its trip's least label and public route.
-- uses: timed_calls, model_trips, model_stops
SELECT c.*, t.source, t.service_id, s.stop_code, t.direction_id, t.trip_headsign,
       regexp_extract(t.route_id, '(?s)^(.*?)(-350|-354)?(-1)?$', 1) AS route_id,
       if(t.source = 'legacy', 'current', 'new') AS published
FROM timed_calls c
LEFT JOIN (SELECT DISTINCT ON (trip_id) * FROM model_trips ORDER BY trip_id, source, service_id) t USING (trip_id)
LEFT JOIN model_stops s USING (stop_id)
