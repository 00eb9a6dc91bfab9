-- uses: filled_stops
SELECT s.* REPLACE (if(f.stop_id IS NULL, s.stop_code, f.stop_code_corrected) AS stop_code)
FROM filled_stops s
LEFT JOIN errant_code_fixes f
       ON f.source = 'revised-2025-04' AND f.stop_id = s.stop_id AND f.stop_code_current = s.stop_code
QUALIFY row_number() OVER (PARTITION BY s.stop_id ORDER BY f.stop_code_corrected) = 1
