-- uses: sampled_calls
WITH routes AS (
    SELECT source, route_id, list(DISTINCT stop_code) AS codes
    FROM sampled_calls
    WHERE stop_code IS NOT NULL
    GROUP BY ALL
)
SELECT p.route_id, len(p.codes) AS n_stations, q.route_id AS successor_route_id,
       if(q.route_id IS NULL, NULL, len(list_intersect(p.codes, q.codes))) AS n_shared,
       n_shared / list_unique(p.codes || q.codes) AS overlap
FROM (SELECT * FROM routes WHERE source = 'legacy') p
LEFT JOIN (SELECT * FROM routes WHERE source = 'revised') q
       ON 10 * len(list_intersect(p.codes, q.codes)) >= 3 * list_unique(p.codes || q.codes)
QUALIFY row_number() OVER (PARTITION BY p.route_id ORDER BY -overlap, p.route_id <> q.route_id, q.route_id) = 1
