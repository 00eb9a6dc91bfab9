-- uses: model_trips
WITH signs AS (
    SELECT source, if(route_id LIKE '%-1', route_id[:-3], route_id) AS line, direction_id, trip_headsign, count(*) AS n
    FROM model_trips
    WHERE direction_id IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT if(source = 'legacy', 'current', 'new') AS source,
           if(line[-4:] IN ('-350', '-354'), line[:-5], line) AS route_id,
           direction_id,
           list(trip_headsign ORDER BY n DESC, trip_headsign)[1] AS most_common_headsign,
           sum(n)::BIGINT AS total_trips
    FROM signs
    GROUP BY signs.source, line, direction_id
)
SELECT *,
       rank() OVER (
           ORDER BY if(route_id SIMILAR TO '[0-9]{1,9}', route_id, NULL)::INT, direction_id, source
       ) AS sort_rank
FROM lines
