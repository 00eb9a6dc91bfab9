-- uses: model_trips
SELECT model_trips.*, count(*) AS n_stops FROM model_trips JOIN stop_times USING (trip_id) GROUP BY ALL
