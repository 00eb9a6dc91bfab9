-- uses: stop_vectors
SELECT * EXCLUDE (distance_m), coalesce(distance_m <= 100, false) AS nearby, distance_m
FROM (
    SELECT u.stop_id, c.stop_id AS candidate_stop_id, c.stop_code AS candidate_stop_code,
           coalesce(u.stop_name = c.stop_name, false) AS same_name,
           coalesce(len(streets) = 2 AND streets[2] || ' / ' || streets[1] = c.stop_name, false) AS flipped_name,
           2 * 6371000 * asin(list_distance(u.vector, c.vector) / 2) AS distance_m
    FROM (SELECT *, split(stop_name, ' / ') AS streets FROM stop_vectors) u
    JOIN stop_vectors c ON u.stop_code IS NULL AND c.stop_code IS NOT NULL
)
WHERE same_name OR flipped_name OR nearby
