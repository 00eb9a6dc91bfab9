-- uses: model_stops, tagged_calls
SELECT s.*, count(c.trip_id) AS n_unused_arrivals
FROM model_stops s LEFT JOIN tagged_calls c USING (stop_id)
GROUP BY ALL
HAVING count(c.source) = 0
