-- A report without rows is missing here, while the query lists its columns with zeros.
-- uses: compare_stop_frequency, service_volume, route_direction_counts, headsign_counts, route_stop_pivot
-- uses: busiest_stops, unused_stops, uncoded_stops, renamed_stations, multiplatform_stops, name_worksheet_by_source
SELECT report, column_name, count(*) AS n_rows,
       count(nullif(cell, '')) AS n_filled, count(DISTINCT nullif(cell, '')) AS n_distinct,
       if(column_name SIMILAR TO 'n|n_.*|.*_rank|direction_id', coalesce(sum(try_cast(cell AS BIGINT)), 0), NULL)::BIGINT
           AS total
FROM (
    SELECT 'compare_stop_frequency' AS report, * FROM (SELECT COLUMNS(*)::VARCHAR FROM compare_stop_frequency)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'service_volume', * FROM (SELECT COLUMNS(*)::VARCHAR FROM service_volume)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'route_direction_counts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM route_direction_counts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'headsign_counts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM headsign_counts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'route_stop_pivot', * FROM (SELECT COLUMNS(*)::VARCHAR FROM route_stop_pivot)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'busiest_stops', * FROM (SELECT COLUMNS(*)::VARCHAR FROM busiest_stops)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'unused_stops', * FROM (SELECT COLUMNS(*)::VARCHAR FROM unused_stops)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'uncoded_stops', * FROM (SELECT COLUMNS(*)::VARCHAR FROM uncoded_stops)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'renamed_stations', * FROM (SELECT COLUMNS(*)::VARCHAR FROM renamed_stations)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'multiplatform_stops', * FROM (SELECT COLUMNS(*)::VARCHAR FROM multiplatform_stops)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'name_worksheet_by_source', * FROM (SELECT COLUMNS(*)::VARCHAR FROM name_worksheet_by_source)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
GROUP BY 1, 2
