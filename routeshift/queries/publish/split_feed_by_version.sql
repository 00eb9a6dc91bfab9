-- uses: running_days, timed_calls, model_stops
WITH versions(source, first_day, last_day) AS (
    VALUES ('legacy', DATE '0001-01-01', DATE '2025-04-26'), ('revised', DATE '2025-04-27', DATE '9999-12-31')
), running AS (
    SELECT DISTINCT source, service_id FROM versions JOIN running_days ON service_date BETWEEN first_day AND last_day
), own_calls AS (
    SELECT DISTINCT source, timed_calls.*
    FROM running JOIN trips USING (service_id) JOIN timed_calls USING (trip_id) SEMI JOIN stops USING (stop_id)
), own_trips AS (
    SELECT DISTINCT source, trips.* FROM own_calls JOIN trips USING (trip_id)
), own_services AS (
    SELECT DISTINCT versions.*, service_id FROM own_trips JOIN versions USING (source)
), figures AS (
    SELECT source, 'trips' AS table_name, count(*) AS n_rows, count(DISTINCT route_id) AS total
    FROM own_trips GROUP BY 1
    UNION ALL
    SELECT source, 'stop_times', count(*), sum(arrival_s) FROM own_calls GROUP BY 1
    UNION ALL
    SELECT source, 'stops', count(DISTINCT stop_id), count(DISTINCT nullif(stop_code, ''))
    FROM own_calls JOIN model_stops USING (stop_id) GROUP BY 1
    UNION ALL
    SELECT source, 'calendar', count(*), sum(least(end_date, last_day) - greatest(start_date, first_day) + 1)
    FROM own_services JOIN dated_calendar USING (service_id)
    WHERE start_date <= end_date AND start_date <= last_day AND end_date >= first_day GROUP BY 1
    UNION ALL
    SELECT source, 'calendar_dates', count(*), sum(exception_type)
    FROM own_services JOIN (SELECT DISTINCT * FROM dated_exceptions) USING (service_id)
    WHERE exception_type IN (1, 2) AND date BETWEEN first_day AND last_day GROUP BY 1
)
SELECT source, table_name, coalesce(n_rows, 0) AS n_rows, coalesce(total, 0)::BIGINT AS total
FROM (SELECT source, unnest(['trips', 'stop_times', 'stops', 'calendar', 'calendar_dates']) AS table_name FROM versions)
LEFT JOIN figures USING (source, table_name)
