-- Each stop as its newest delivered line has it, with the number of such lines.
-- uses: read_stop_files
SELECT stop_id, stop_code, stop_name, stop_lat, stop_lon, platform_code, file_id,
       count(file_id) OVER (PARTITION BY stop_id) AS n_lines
FROM (SELECT * FROM read_stop_files UNION ALL BY NAME SELECT * FROM stops) LEFT JOIN feed_files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY exported_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
