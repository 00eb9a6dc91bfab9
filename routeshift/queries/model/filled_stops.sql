-- The stops after the first correction step.
SELECT s.* REPLACE (coalesce(s.stop_code, (
    SELECT min(f.stop_code) FROM null_code_fixes f WHERE f.source = 'revised-2025-04' AND f.stop_id = s.stop_id
)) AS stop_code)
FROM stops s
