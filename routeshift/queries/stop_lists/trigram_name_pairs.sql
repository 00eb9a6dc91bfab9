-- All the true pairs, of which approx_name_matches may miss a few.
WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY source, stop_name) AS size
    FROM (
        SELECT DISTINCT source, stop_name,
                        substring(lower(stop_name), unnest(range(1, length(stop_name) - 1)), 3) AS gram
        FROM stop_versions
    )
)
SELECT p.stop_name AS name_legacy, q.stop_name AS name_revised, count(*) / (p.size + q.size - count(*)) AS jaccard
FROM grams p JOIN grams q USING (gram)
WHERE p.source = 'legacy' AND q.source = 'revised' AND p.stop_name <> q.stop_name
GROUP BY p.stop_name, q.stop_name, p.size, q.size
HAVING jaccard >= 0.6
