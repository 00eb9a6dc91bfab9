-- uses: web_stop_frequency
SELECT *, 100 * (n_new - n_current) / nullif(n_current, 0) AS pct_change
FROM (
    SELECT ward_number,
           coalesce(f.service_id, 'all') AS service_id,
           coalesce(f.service_window, 'all') AS service_window,
           sum(if(source = 'current', n_stop_times, 0))::BIGINT AS n_current,
           sum(if(source = 'new', n_stop_times, 0))::BIGINT AS n_new
    FROM web_stop_frequency f
    GROUP BY ward_number, CUBE (f.service_id, f.service_window)
)
