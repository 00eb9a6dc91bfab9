-- Rows, nulls and distinct values of each column of the five typed feed tables.
-- uses: dated_calendar, dated_exceptions
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) - count(nullif(cell, '')) AS n_null, count(DISTINCT nullif(cell, '')) AS n_distinct
FROM (
    SELECT 'calendar' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dated_calendar)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'calendar_dates', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dated_exceptions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stops', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stops)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'trips', * FROM (SELECT COLUMNS(*)::VARCHAR FROM trips)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stop_times', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stop_times)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
