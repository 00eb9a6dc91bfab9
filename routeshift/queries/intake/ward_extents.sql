-- The size and bounding box of each ward's geometry.
-- uses: ward_polygons
SELECT objectid AS id, name, ward AS number, extent.* EXCLUDE (objectid)
FROM wards LEFT JOIN (
    SELECT objectid, len(polygons)::INT AS n_polygons, (len(flatten(polygons)) - len(polygons))::INT AS n_holes,
           count(*)::INT AS n_vertices,
           min(point[1]) AS min_lon, max(point[1]) AS max_lon, min(point[2]) AS min_lat, max(point[2]) AS max_lat
    FROM (SELECT objectid, polygons, unnest(flatten(flatten(polygons))) AS point FROM ward_polygons)
    GROUP BY 1, 2, 3
) extent USING (objectid)
