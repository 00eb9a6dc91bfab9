-- uses: sampled_calls, stop_name_rank
SELECT source, service_id, stop_code, stop_name, count(*) AS n
FROM sampled_calls LEFT JOIN (SELECT * FROM stop_name_rank WHERE rn = 1) USING (source, stop_code)
GROUP BY ALL
