-- uses: name_correction_worksheet
WITH sheet AS (SELECT DISTINCT * FROM station_name_fixes),
known AS (
    SELECT stop_code, stop_name_corrected
    FROM sheet
    WHERE stop_name_corrected <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stop_code ORDER BY count(*) DESC, stop_name_corrected) = 1
)
SELECT *, false AS carried FROM sheet
UNION ALL
SELECT w.* REPLACE (known.stop_name_corrected AS stop_name_corrected), true
FROM name_correction_worksheet w
JOIN known USING (stop_code)
ANTI JOIN sheet USING (source, stop_code, stop_id_normalized, stop_name_normalized)
WHERE w.stop_name_normalized IS NOT NULL
