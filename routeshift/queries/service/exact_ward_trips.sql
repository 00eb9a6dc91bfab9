-- The true numbers that approx_ward_trips estimates.
-- uses: sampled_calls, web_stations
SELECT source, service_id, ward_number, count(*) AS n_stop_times, count(DISTINCT trip_id) AS n_trips
FROM sampled_calls JOIN web_stations USING (stop_code)
WHERE ward_number IS NOT NULL
GROUP BY source, service_id, ROLLUP (ward_number)
