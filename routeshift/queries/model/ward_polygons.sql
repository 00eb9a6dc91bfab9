-- Each ward's geometry as a list of polygons.
SELECT objectid, name, ward,
       CASE shape ->> 'type'
           WHEN 'Polygon' THEN [try_cast(shape -> 'coordinates' AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN try_cast(shape -> 'coordinates' AS DOUBLE[][][][]) END AS polygons
FROM (SELECT *, try_cast(geometry_json AS JSON) AS shape FROM wards)
