-- uses: sampled_calls
SELECT source, stop_code, stop_name, stop_lat, stop_lon, count(*) AS n
FROM sampled_calls LEFT JOIN (
    SELECT DISTINCT ON (source, stop_code) *
    FROM (
        SELECT source, c.stop_code, stop_name, stop_lat, stop_lon, count(*) AS calls
        FROM sampled_calls c JOIN stop_versions USING (source, stop_id)
        GROUP BY ALL
    )
    ORDER BY source, stop_code, -calls, stop_name, stop_lat, stop_lon
) USING (source, stop_code)
GROUP BY ALL
