-- uses: sampled_calls
WITH sides AS (
    SELECT source, stop_code, service_id, min(arrival_s) AS first_s, max(arrival_s) AS last_s,
           list(DISTINCT route_id) AS routes
    FROM sampled_calls
    WHERE stop_code IS NOT NULL
    GROUP BY ALL
)
SELECT stop_code, service_id,
       CASE WHEN q.source IS NULL THEN 'lost' WHEN p.source IS NULL THEN 'gained' ELSE 'kept' END AS status,
       p.first_s AS first_s_legacy, p.last_s AS last_s_legacy, q.first_s AS first_s_revised, q.last_s AS last_s_revised,
       list_sort([route FOR route IN coalesce(p.routes, [])
                  IF NOT list_has(coalesce(q.routes, []), route)]) AS routes_lost,
       list_sort([route FOR route IN coalesce(q.routes, [])
                  IF NOT list_has(coalesce(p.routes, []), route)]) AS routes_gained
FROM (SELECT * FROM sides WHERE source = 'legacy') p
FULL JOIN (SELECT * FROM sides WHERE source = 'revised') q USING (stop_code, service_id)
