-- uses: sampled_calls, trip_stop_details
SELECT *, rank() OVER (PARTITION BY focus_stop_code, source ORDER BY -visit_count)::INT AS visit_rank
FROM (
    SELECT focus_stop_code, source, stop_code, stop_name, count(*) AS visit_count
    FROM (SELECT DISTINCT trip_id, stop_code AS focus_stop_code FROM sampled_calls)
    JOIN trip_stop_details USING (trip_id)
    WHERE stop_code <> focus_stop_code
    GROUP BY ALL
)
