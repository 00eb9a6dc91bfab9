-- uses: sampled_calls
WITH RECURSIVE visits AS (
    SELECT DISTINCT source, service_id, trip_id, stop_code FROM sampled_calls WHERE stop_code IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT p.source, p.service_id, p.stop_code, q.stop_code AS neighbour
    FROM visits p JOIN visits q USING (trip_id)
), reach(source, service_id, stop_code, origin) AS (
    SELECT source, service_id, stop_code, stop_code FROM links GROUP BY 1, 2, 3 HAVING stop_code = min(neighbour)
    UNION
    SELECT source, service_id, neighbour, origin FROM reach JOIN links USING (source, service_id, stop_code)
)
SELECT source, service_id, stop_code, min(origin) AS component_code,
       count(*) OVER (PARTITION BY source, service_id, min(origin)) AS n_stations
FROM reach
GROUP BY 1, 2, 3
