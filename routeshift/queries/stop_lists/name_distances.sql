-- All ordered pairs of comparable names. DuckDB counts edits in bytes, so every non-ASCII character is first
-- replaced by a byte that lower-cased names never contain.
WITH names AS (
    SELECT stop_name AS name, lower(stop_name) AS folded
    FROM (SELECT stop_name FROM stops UNION SELECT stop_name FROM stop_versions)
    WHERE stop_name <> ''
), alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(folded, '[^\x00-\x7F]')) AS letter FROM names)
), spelled AS MATERIALIZED (
    SELECT name, unicode(name) AS initial, length(name) AS size, translate(
        folded,
        (SELECT letters FROM alphabet),
        array_to_string(list_transform(range(65, 91) || range(14, 32), lambda code: chr(code::INT)), '')) AS bytes
    FROM names
)
SELECT p.name AS name1, q.name AS name2, greatest(p.size, q.size) AS longer,
       levenshtein(p.bytes, q.bytes)::INT AS distance,
       floor(floor(1000 * (longer - distance) / longer + 0.5) / 10 + 0.5) / 100 AS similarity
FROM spelled p JOIN spelled q ON p.initial = q.initial AND p.size BETWEEN q.size - 3 AND q.size + 3
WHERE distance <= 5
