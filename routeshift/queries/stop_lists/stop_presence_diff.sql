SELECT stop_id, count(*) FILTER (source = 'legacy') AS n_legacy, count(*) FILTER (source = 'revised') AS n_revised
FROM stop_versions
GROUP BY ALL
HAVING n_legacy <> n_revised
