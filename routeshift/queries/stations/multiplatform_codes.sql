SELECT DISTINCT stop_code FROM stop_versions GROUP BY source, stop_code HAVING count(*) >= 2
