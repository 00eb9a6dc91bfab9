SELECT * FROM stop_versions QUALIFY count(stop_code) OVER (PARTITION BY stop_code) = 1
