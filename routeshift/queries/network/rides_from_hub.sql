-- uses: sampled_calls, hub
WITH RECURSIVE stations AS (
    SELECT DISTINCT source, service_id, stop_code FROM sampled_calls WHERE stop_code IS NOT NULL
), rides AS MATERIALIZED (
    SELECT DISTINCT p.source, p.service_id, p.stop_code, q.stop_code AS alight
    FROM sampled_calls p JOIN sampled_calls q ON q.trip_id = p.trip_id AND q.stop_sequence > p.stop_sequence
), reach(source, service_id, stop_code, n_rides) USING KEY (source, service_id, stop_code) AS (
    SELECT *, 0 FROM stations SEMI JOIN hub USING (stop_code)
    UNION ALL
    SELECT DISTINCT r.source, r.service_id, alight, r.n_rides + 1
    FROM reach r JOIN rides USING (source, service_id, stop_code)
    ANTI JOIN recurring.reach seen
           ON seen.source = r.source AND seen.service_id = r.service_id AND seen.stop_code = alight
    WHERE alight IS NOT NULL
)
SELECT * FROM stations LEFT JOIN reach USING (source, service_id, stop_code)
