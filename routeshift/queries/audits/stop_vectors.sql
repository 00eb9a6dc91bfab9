-- The stops with a unit vector for each valid position.
SELECT *, CASE WHEN isfinite(stop_lat + stop_lon) AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 THEN [
    cos(radians(stop_lat)) * cos(radians(stop_lon)),
    cos(radians(stop_lat)) * sin(radians(stop_lon)),
    sin(radians(stop_lat))
] END AS vector
FROM stops
