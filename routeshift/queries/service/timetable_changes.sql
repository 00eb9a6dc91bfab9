-- uses: model_trips, model_stops, timed_calls
WITH runs AS (
    SELECT trip_id, min(arrival_s) AS start, list_distinct(list(stop_code)) AS codes
    FROM timed_calls LEFT JOIN model_stops USING (stop_id) GROUP BY 1 HAVING start IS NOT NULL
), starts AS (
    SELECT source, trip_id, start, codes,
           {'service_id': service_id, 'direction_id': direction_id,
            'route_id': regexp_replace(regexp_replace(route_id, '-1$', ''), '-(350|354)$', '')} AS line,
           dense_rank() OVER (ORDER BY line) AS line_no
    FROM model_trips JOIN runs USING (trip_id)
), olds AS (
    SELECT * FROM starts WHERE source = 'legacy'
), news AS (
    SELECT * FROM starts WHERE source = 'revised'
), offers AS (
    SELECT line_no, list([{'old_id': o.trip_id, 'new_id': n.trip_id}]
                         ORDER BY abs(n.start - o.start), o.trip_id, n.trip_id) AS closest_first
    FROM olds o JOIN news n USING (line_no) WHERE abs(n.start - o.start) <= 1800 GROUP BY 1
), pairs AS (
    SELECT line_no, unnest(list_reduce(closest_first, lambda taken, offer: if(
        list_bool_or([pair.old_id = offer[1].old_id OR pair.new_id = offer[1].new_id FOR pair IN taken]),
        taken, taken || offer)), recursive := true)
    FROM offers
)
SELECT coalesce(o.line, n.line).service_id AS service_id, coalesce(o.line, n.line).route_id AS route_id,
       coalesce(o.line, n.line).direction_id AS direction_id,
       o.trip_id AS legacy_trip_id, n.trip_id AS revised_trip_id, n.start - o.start AS shift_s,
       if(shift_s IS NULL, NULL, len(o.codes) - len(list_intersect(o.codes, n.codes))) AS n_lost,
       n_lost + len(n.codes) - len(o.codes) AS n_gained,
       CASE WHEN n.trip_id IS NULL THEN 'removed' WHEN o.trip_id IS NULL THEN 'added'
            WHEN n_lost + n_gained > 0 THEN 'rerouted' WHEN shift_s <> 0 THEN 'retimed' ELSE 'unchanged' END AS status
FROM olds o
LEFT JOIN pairs p ON p.line_no = o.line_no AND p.old_id = o.trip_id
FULL JOIN news n ON n.line_no = p.line_no AND n.trip_id = p.new_id
