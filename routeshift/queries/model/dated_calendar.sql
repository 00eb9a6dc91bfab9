-- The calendar with its dates parsed.
SELECT * REPLACE (
    if(start_date SIMILAR TO '[0-9]{8}', try_strptime(start_date, '%Y%m%d')::DATE, NULL) AS start_date,
    if(end_date SIMILAR TO '[0-9]{8}', try_strptime(end_date, '%Y%m%d')::DATE, NULL) AS end_date)
FROM calendar
