-- How the feed's calls divide into kept, unused and orphan rows.
-- uses: tagged_calls
SELECT CASE WHEN source IS NOT NULL THEN 'kept' WHEN trip_id IN (SELECT trip_id FROM trips) THEN 'unused'
            ELSE 'orphan' END AS destination,
       source, service_id, service_window, count(*) AS n_rows, count(*) - count(stop_code) AS n_uncoded
FROM tagged_calls
GROUP BY ALL
