-- Every call of the feed with its parsed time and window.
SELECT * EXCLUDE (clock),
       clock[1] * 3600 + clock[2] * 60 + clock[3] AS arrival_s,
       round(arrival_s // 60 / 60, 2) AS arrival_time_frac,
       CASE WHEN arrival_s < 18000 THEN 'off_peak_night'
            WHEN arrival_s < 23400 THEN 'off_peak_morning'
            WHEN arrival_s < 32400 THEN 'peak_morning'
            WHEN arrival_s < 54000 THEN 'off_peak_midday'
            WHEN arrival_s < 66600 THEN 'peak_afternoon'
            WHEN arrival_s < 82800 THEN 'off_peak_evening'
            ELSE 'off_peak_night' END AS service_window
FROM (
    SELECT *, if(arrival_time SIMILAR TO '[0-9]{1,2}(:[0-5][0-9]){2}', split(arrival_time, ':'), NULL)::INT[] AS clock
    FROM stop_times
)
