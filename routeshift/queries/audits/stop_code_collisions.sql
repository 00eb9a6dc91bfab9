-- uses: stop_vectors
SELECT stop_code, count(DISTINCT a.stop_id) AS n_stops, count(DISTINCT a.stop_name) AS n_names,
       max(2 * 6371000 * asin(list_distance(a.vector, b.vector) / 2)) AS spread_m
FROM stop_vectors a JOIN stop_vectors b USING (stop_code)
WHERE a.vector IS NOT NULL AND b.vector IS NOT NULL
GROUP BY ALL
HAVING spread_m > 300
