-- uses: match_stops_across_sources
WITH RECURSIVE links AS MATERIALIZED (
    SELECT p.stop_id AS here, q.stop_id AS there FROM stop_versions p JOIN stop_versions q USING (stop_code)
    UNION SELECT id1, id2 FROM match_stops_across_sources
    UNION SELECT id2, id1 FROM match_stops_across_sources
), reach(stop_id, reached) AS (
    SELECT stop_id, stop_id FROM stop_versions
    UNION
    SELECT stop_id, there FROM reach JOIN links ON here = reached
)
SELECT source, stop_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM stop_versions JOIN (SELECT stop_id, min(reached) AS cluster_id FROM reach GROUP BY 1) USING (stop_id)
