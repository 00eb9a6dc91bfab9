-- uses: model_stop_times
SELECT c.*, stop_name, dense_rank() OVER (PARTITION BY trip_id ORDER BY stop_sequence)::INT AS call_order
FROM model_stop_times c JOIN stop_versions USING (source, stop_id)
