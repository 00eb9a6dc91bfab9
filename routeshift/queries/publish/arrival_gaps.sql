-- Every sampled call with the seconds until the next of its series.
-- uses: sampled_calls
SELECT *, lead(arrival_s) OVER series - arrival_s AS gap
FROM sampled_calls
WINDOW series AS (
    PARTITION BY source, service_id, stop_code, route_id, direction_id ORDER BY arrival_s, trip_id, stop_sequence)
