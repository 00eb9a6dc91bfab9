-- uses: source_exclusive_stops
SELECT stop_code, count(stop_code) AS n_stops FROM source_exclusive_stops GROUP BY ALL
