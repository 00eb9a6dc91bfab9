-- uses: web_stations, frequency_pivot
SELECT web_stations.*, coalesce(n_current, 0) AS n_stops_current, coalesce(n_new, 0) AS n_stops_new
FROM web_stations LEFT JOIN frequency_pivot USING (stop_code)
