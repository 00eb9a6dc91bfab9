-- uses: busiest_platforms
SELECT p.* REPLACE (if(f.source IS NULL, p.stop_name_normalized, f.stop_name_corrected) AS stop_name_normalized)
FROM busiest_platforms p
LEFT JOIN (SELECT * FROM station_name_fixes WHERE source = 'revised-2025-04') f
    USING (stop_code, stop_id_normalized, stop_name_normalized)
QUALIFY row_number() OVER (PARTITION BY p.stop_code ORDER BY f.stop_name_corrected) = 1
