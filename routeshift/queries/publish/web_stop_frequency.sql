-- uses: station_frequency, web_stations
SELECT f.* EXCLUDE (n_stop_times), ward_number, n_stop_times
FROM station_frequency f LEFT JOIN web_stations USING (stop_code)
