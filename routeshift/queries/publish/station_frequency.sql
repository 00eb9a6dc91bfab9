-- Distinct arrivals per published version, service day, window and code.
-- uses: sampled_calls
SELECT published AS source, service_id, service_window, stop_code, count(DISTINCT c) AS n_stop_times
FROM sampled_calls c
GROUP BY 1, 2, 3, 4
