-- uses: arrival_gaps
SELECT route_id, direction_id, service_id, service_window,
       count(old_gap) AS n_current, count(new_gap) AS n_new,
       median(old_gap)::DOUBLE AS median_current, median(new_gap)::DOUBLE AS median_new,
       max(old_gap) AS max_current, max(new_gap) AS max_new
FROM (
    SELECT *, if(source = 'legacy', gap, NULL) AS old_gap, if(source = 'revised', gap, NULL) AS new_gap
    FROM arrival_gaps
)
WHERE stop_code IS NOT NULL AND gap > 0
GROUP BY ALL
