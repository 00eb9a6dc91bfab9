-- uses: model_stops
SELECT * EXCLUDE (stop_code) FROM model_stops WHERE stop_code IS NULL
