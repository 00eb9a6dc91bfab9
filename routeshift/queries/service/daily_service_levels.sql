-- uses: running_days
SELECT service_date, count(DISTINCT service_id) AS n_services, count(trip_id) AS n_trips,
       coalesce(sum(calls), 0)::BIGINT AS n_stop_times
FROM running_days
LEFT JOIN trips USING (service_id)
LEFT JOIN (SELECT trip_id, count(*) AS calls FROM stop_times GROUP BY 1) USING (trip_id)
GROUP BY ALL
