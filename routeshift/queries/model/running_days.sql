-- Every date on which each service runs.
-- uses: dated_calendar, dated_exceptions
(
    SELECT service_id, day::DATE AS service_date
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM dated_calendar)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1
    UNION
    SELECT service_id, date FROM dated_exceptions WHERE exception_type = 1 AND date IS NOT NULL
)
EXCEPT
SELECT service_id, date FROM dated_exceptions WHERE exception_type = 2
