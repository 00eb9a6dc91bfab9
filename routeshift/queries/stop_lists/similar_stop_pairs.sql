-- uses: name_distances
SELECT name1, p.stop_code AS code1, p.stop_id AS id1,
       name2, q.stop_code AS code2, q.stop_id AS id2, distance, similarity
FROM name_distances JOIN stops p ON p.stop_name = name1 JOIN stops q ON q.stop_name = name2
WHERE name1 < name2 AND 100 * distance <= 20 * longer
