-- uses: sampled_calls, busiest_platforms, stop_vectors
WITH days AS (
    SELECT d.*, vector
    FROM (SELECT service_id, stop_code, bool_or(source = 'revised') AS served FROM sampled_calls GROUP BY ALL) d
    JOIN busiest_platforms USING (stop_code)
    JOIN stop_vectors ON stop_id = stop_id_normalized
), closest AS (
    SELECT service_id, p.stop_code, q.stop_code AS nearest_stop_code,
           2 * 6371000 * asin(list_distance(p.vector, q.vector) / 2) AS distance_m
    FROM days p JOIN days q USING (service_id)
    WHERE q.served AND NOT p.served AND distance_m <= 1000
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY service_id, p.stop_code) + 0.001
)
SELECT DISTINCT ON (service_id, stop_code) service_id, stop_code, nearest_stop_code, distance_m
FROM days LEFT JOIN closest USING (service_id, stop_code)
WHERE NOT served
ORDER BY service_id, stop_code, nearest_stop_code
