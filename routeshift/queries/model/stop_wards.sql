-- uses: ward_polygons
WITH rings AS (
    SELECT objectid, ward, part, unnest(polygon) AS ring
    FROM (SELECT *, unnest(polygons) AS polygon, generate_subscripts(polygons, 1) AS part FROM ward_polygons)
), edges AS (
    SELECT objectid, ward, part, p[1] AS px, p[2] AS py, q[1] AS qx, q[2] AS qy
    FROM (SELECT objectid, ward, part, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings)
), inside AS (
    SELECT stop_id, objectid, ward
    FROM stops JOIN edges ON stop_lat BETWEEN least(py, qy) AND greatest(py, qy)
    GROUP BY stop_id, objectid, ward, part
    HAVING count_if((py > stop_lat) <> (qy > stop_lat)
                    AND stop_lon < px + (stop_lat - py) * (qx - px) / (qy - py)) % 2 = 1
       AND NOT bool_or((qx - px) * (stop_lat - py) = (qy - py) * (stop_lon - px)
                       AND stop_lon BETWEEN least(px, qx) AND greatest(px, qx))
)
SELECT DISTINCT ON (stop_id) stop_id, objectid AS ward_id, ward AS ward_number
FROM stops LEFT JOIN inside USING (stop_id)
ORDER BY stop_id, objectid
