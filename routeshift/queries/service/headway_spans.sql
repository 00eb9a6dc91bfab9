-- The span and longest gap of each series of timed arrivals.
-- uses: arrival_gaps
SELECT published AS source, service_id, stop_code, route_id, direction_id, count(*) AS n_arrivals,
       min(arrival_s) AS first_s, max(arrival_s) AS last_s, max(gap) AS max_gap_s
FROM arrival_gaps
WHERE arrival_s IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
