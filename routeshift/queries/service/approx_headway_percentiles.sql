-- uses: arrival_gaps
SELECT * EXCLUDE (gaps), len(gaps) AS n_gaps,
       gaps[(50 * n_gaps + 99) // 100] AS p50_s,
       gaps[(90 * n_gaps + 99) // 100] AS p90_s,
       gaps[(99 * n_gaps + 99) // 100] AS p99_s
FROM (
    SELECT published AS source, service_id, service_window, list(gap ORDER BY gap) AS gaps
    FROM arrival_gaps
    WHERE gap IS NOT NULL
    GROUP BY 1, 2, 3
)
