-- uses: newest_stops
SELECT * EXCLUDE (n_lines),
       CASE WHEN stop_id NOT IN (SELECT stop_id FROM stops) THEN 'inserted'
            WHEN stop_id IN (
                SELECT stop_id FROM (SELECT * EXCLUDE (file_id, n_lines) FROM newest_stops EXCEPT SELECT * FROM stops)
            ) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM newest_stops
