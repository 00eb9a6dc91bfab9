-- uses: uncoded_visits
SELECT focus_stop_id, stop_times.*, stop_name
FROM uncoded_visits JOIN stop_times USING (trip_id) LEFT JOIN stops USING (stop_id)
WHERE stop_sequence <= 3
