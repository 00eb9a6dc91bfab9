-- The rows of suggest_stop_codes for the corrected stops.
-- uses: model_stops, stop_vectors
WITH corrected AS (
    SELECT m.stop_id, m.stop_code, m.stop_name, vector, split(m.stop_name, ' / ') AS streets
    FROM model_stops m JOIN stop_vectors USING (stop_id)
)
SELECT u.stop_id, c.stop_id AS candidate_id, c.stop_code AS candidate_code,
       u.stop_name = c.stop_name OR len(u.streets) = 2 AND u.streets[2] || ' / ' || u.streets[1] = c.stop_name AS named,
       2 * 6371000 * asin(list_distance(u.vector, c.vector) / 2) AS distance_m
FROM corrected u JOIN corrected c ON u.stop_code IS NULL AND c.stop_code IS NOT NULL
WHERE named OR distance_m <= 100
