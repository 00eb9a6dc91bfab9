-- What a stored model holds.
-- uses: model_services, model_trips, model_stops, tagged_calls, web_stations
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'service_ids_oi' AS table_name, source, day_of_week AS service_day FROM model_services
    UNION ALL SELECT 'trips', source, service_id FROM model_trips
    UNION ALL SELECT 'stops', NULL, NULL FROM model_stops
    UNION ALL SELECT if(source IS NULL, 'stop_times_unused', 'stop_times'), source, service_id FROM tagged_calls
    UNION ALL SELECT 'stops_normalized', NULL, NULL FROM web_stations
)
GROUP BY ALL
