-- uses: station_frequency
SELECT stop_code,
       (sum(n_stop_times) FILTER (source = 'current'))::BIGINT AS n_current,
       (sum(n_stop_times) FILTER (source = 'new'))::BIGINT AS n_new
FROM station_frequency
WHERE service_window = 'peak_afternoon' AND service_id IN ('weekday', 'saturday')
GROUP BY ALL
