-- uses: name_distances
SELECT name1, p.stop_code AS code1, p.stop_id AS id1, p.source AS source1,
       name2, q.stop_code AS code2, q.stop_id AS id2, q.source AS source2, distance, similarity
FROM name_distances JOIN stop_versions p ON p.stop_name = name1 JOIN stop_versions q ON q.stop_name = name2
WHERE source1 < source2 AND 100 * distance <= 15 * longer
