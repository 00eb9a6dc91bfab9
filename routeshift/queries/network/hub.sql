-- The station with the most arrivals.
-- uses: sampled_calls
SELECT stop_code FROM sampled_calls WHERE stop_code IS NOT NULL GROUP BY 1 ORDER BY -count(*), 1 LIMIT 1
