-- uses: uncoded_stops, code_candidates, trip_patterns
WITH positions AS (
    SELECT pattern_rank, stop_ids, unnest(stop_ids) AS stop_id, generate_subscripts(stop_ids, 1) AS place
    FROM trip_patterns
), reasons AS (
    SELECT *, CASE WHEN distance_m <= 100
                        AND stop_id IN (SELECT stop_id FROM stop_times GROUP BY 1 HAVING bool_and(stop_sequence = 1))
                        AND candidate_id IN (SELECT stop_ids[place + 1] FROM positions WHERE stop_id = c.stop_id)
                   THEN 1 WHEN named THEN 2 ELSE 3 END AS reason
    FROM code_candidates c
), closest AS (
    SELECT * FROM reasons
    QUALIFY reason = min(reason) OVER (PARTITION BY stop_id)
        AND coalesce(distance_m, 1e9) <= min(coalesce(distance_m, 1e9)) OVER (PARTITION BY stop_id, reason) + 0.001
), verdicts AS (
    SELECT stop_id, candidate_id, candidate_code, coalesce(['layup', 'name_match', 'nearby'][reason], if(
        stop_id IN (SELECT stop_id FROM positions WHERE pattern_rank = 1 AND place NOT IN (1, len(stop_ids))),
        'temporary', 'unresolved')) AS verdict
    FROM uncoded_stops
    LEFT JOIN (SELECT DISTINCT ON (stop_id) * FROM closest ORDER BY stop_id, candidate_id) USING (stop_id)
)
SELECT stop_id, verdict, candidate_id AS matched_stop_id,
       CASE verdict WHEN 'layup' THEN 'LAYUP' WHEN 'temporary' THEN 'TEMP' ELSE candidate_code END AS stop_code
FROM verdicts
