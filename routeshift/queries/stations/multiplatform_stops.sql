SELECT source, * EXCLUDE (source, platform_code), count(stop_code) OVER (PARTITION BY source, stop_code) AS n_platforms
FROM stop_versions
QUALIFY n_platforms >= 2
