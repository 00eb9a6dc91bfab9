-- uses: sampled_calls
WITH calls AS (
    SELECT DISTINCT source, service_id, stop_code, route_id, arrival_s
    FROM sampled_calls
    WHERE stop_code IS NOT NULL AND arrival_s IS NOT NULL
)
SELECT source, service_id, stop_code, count(*) AS n_waits, avg(wait) AS mean_wait_s, max(wait) AS max_wait_s
FROM (
    SELECT p.*, min(q.arrival_s - p.arrival_s) AS wait
    FROM calls p JOIN calls q USING (source, service_id, stop_code)
    WHERE q.route_id <> p.route_id AND q.arrival_s >= p.arrival_s
    GROUP BY ALL
)
GROUP BY ALL
