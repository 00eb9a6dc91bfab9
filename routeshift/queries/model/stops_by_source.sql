-- uses: model_stops, sampled_calls
SELECT DISTINCT c.source, s.* FROM sampled_calls c JOIN model_stops s USING (stop_id)
