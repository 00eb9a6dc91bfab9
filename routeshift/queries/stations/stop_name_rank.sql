-- uses: sampled_calls
SELECT *, row_number() OVER (PARTITION BY source, stop_code ORDER BY -stop_count, stop_name)::INT AS rn
FROM (
    SELECT source, c.stop_code, stop_name, count(*) AS stop_count
    FROM sampled_calls c JOIN stop_versions USING (source, stop_id)
    GROUP BY ALL
)
