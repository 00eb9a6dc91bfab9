-- uses: stations_by_source
SELECT stop_code, p.stop_name_normalized AS name_legacy, q.stop_name_normalized AS name_revised
FROM stations_by_source p JOIN stations_by_source q USING (stop_code)
WHERE p.source = 'legacy' AND q.source = 'revised' AND name_legacy <> name_revised
