-- uses: filled_stops, model_stops
SELECT fix.*,
       CASE WHEN fix.source IS DISTINCT FROM 'revised-2025-04' THEN 'inactive'
            WHEN stops.stop_id IS NULL THEN 'unknown_stop'
            WHEN sheet = 'null_code' AND stops.stop_code IS NOT NULL THEN 'stale'
            WHEN sheet = 'errant_code' AND (old_code = filled.stop_code) IS NOT TRUE THEN 'stale'
            WHEN new_code IS DISTINCT FROM if(sheet = 'null_code', filled.stop_code, fixed.stop_code) THEN 'overruled'
            ELSE 'applied' END AS status
FROM (
    SELECT 'errant_code' AS sheet, source, stop_id, stop_code_current AS old_code, stop_code_corrected AS new_code,
           count(*) AS n_rows
    FROM errant_code_fixes GROUP BY ALL
    UNION ALL
    SELECT 'null_code', source, stop_id, NULL, stop_code, count(*) FROM null_code_fixes GROUP BY ALL
) fix
LEFT JOIN stops ON stops.stop_id = fix.stop_id
LEFT JOIN filled_stops filled ON filled.stop_id = fix.stop_id
LEFT JOIN model_stops fixed ON fixed.stop_id = fix.stop_id
