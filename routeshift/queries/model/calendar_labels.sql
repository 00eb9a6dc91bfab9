-- uses: dated_calendar, sample_days
SELECT service_id,
       ['weekday', 'saturday', 'sunday'][list_position([friday, saturday, sunday], 1)] AS day_of_week,
       if(end_date < DATE '2025-04-27', 'legacy', 'revised') AS source
FROM dated_calendar
WHERE day_of_week IS NOT NULL AND EXISTS (SELECT 1 FROM sample_days WHERE day BETWEEN start_date AND end_date)
