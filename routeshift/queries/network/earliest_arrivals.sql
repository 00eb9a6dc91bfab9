-- uses: sampled_calls, hub
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT * FROM sampled_calls WHERE service_id = 'weekday' AND stop_code IS NOT NULL AND arrival_s IS NOT NULL
), reach(source, stop_code, earliest_s) USING KEY (source, stop_code) AS (
    SELECT DISTINCT source, stop_code, 28800 FROM calls SEMI JOIN hub USING (stop_code)
    UNION ALL
    SELECT alight.source, alight.stop_code, min(alight.arrival_s)
    FROM reach r
    JOIN calls board ON board.source = r.source AND board.stop_code = r.stop_code AND board.arrival_s >= r.earliest_s
    JOIN calls alight ON alight.trip_id = board.trip_id AND alight.stop_sequence > board.stop_sequence
                     AND alight.arrival_s >= board.arrival_s
    ANTI JOIN recurring.reach best
           ON best.source = alight.source AND best.stop_code = alight.stop_code AND best.earliest_s <= alight.arrival_s
    GROUP BY 1, 2
)
SELECT * FROM (SELECT DISTINCT source, stop_code FROM calls) LEFT JOIN reach USING (source, stop_code)
