-- uses: sampled_calls
SELECT *, row_number() OVER (PARTITION BY source, stop_code ORDER BY -n_stops, stop_id)::INT AS n_stops_rank
FROM (
    SELECT v.* EXCLUDE (platform_code), count(*) AS n_stops
    FROM stop_versions v JOIN sampled_calls USING (source, stop_id)
    GROUP BY ALL
)
