-- uses: match_stops_across_sources
SELECT * EXCLUDE (distance, similarity), if(code1 = code2, 'same_code', 'different_code') AS code_status
FROM match_stops_across_sources
WHERE similarity = 1 AND code1 IS NOT NULL AND code2 IS NOT NULL
