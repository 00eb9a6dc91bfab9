-- The hops that learned_run_times learns from and predicts.
-- uses: sampled_calls, stop_vectors
WITH calls AS (SELECT DISTINCT * FROM sampled_calls)
SELECT source, trip_id, stop_sequence, lead(arrival_s) OVER trip - arrival_s AS run_s
FROM calls LEFT JOIN stop_vectors USING (stop_id)
WHERE trip_id NOT IN (SELECT trip_id FROM calls GROUP BY trip_id, stop_sequence HAVING count(*) > 1)
WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
QUALIFY run_s BETWEEN 0 AND 3600 AND vector IS NOT NULL AND lead(vector) OVER trip IS NOT NULL
