-- The calendar exceptions with their dates parsed.
SELECT * REPLACE (if(date SIMILAR TO '[0-9]{8}', try_strptime(date, '%Y%m%d')::DATE, NULL) AS date)
FROM calendar_dates
