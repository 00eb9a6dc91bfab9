-- uses: timed_calls
WITH RECURSIVE calls AS (
    SELECT DISTINCT ON (trip_id, stop_sequence) trip_id, stop_sequence, stop_id, arrival_s AS given
    FROM timed_calls ORDER BY trip_id, stop_sequence, arrival_s NULLS LAST, stop_id
), placed AS MATERIALIZED (
    SELECT *, row_number() OVER trip AS place,
           given + if(given < 21600 AND max(given) OVER trip >= 64800, 86400, 0) AS time
    FROM calls WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
), chains AS (
    SELECT trip_id, place, time, 1 AS size FROM placed WHERE time IS NOT NULL
    UNION
    SELECT p.trip_id, p.place, p.time, c.size + 1
    FROM chains c JOIN placed p ON p.trip_id = c.trip_id AND p.place < c.place AND p.time <= c.time
), kept AS (
    (SELECT DISTINCT ON (trip_id) * FROM chains ORDER BY trip_id, size DESC, place)
    UNION ALL
    SELECT c.trip_id, min(c.place), arg_min(c.time, c.place), c.size
    FROM kept k
    JOIN chains c ON c.trip_id = k.trip_id AND c.size = k.size - 1 AND c.place > k.place AND c.time >= k.time
    GROUP BY c.trip_id, c.size
)
SELECT p.trip_id, stop_sequence, stop_id,
       if(a.place = p.place, p.time, a.time + (b.time - a.time) * (p.place - a.place) // (b.place - a.place))::INTEGER
           AS arrival_s,
       CASE WHEN a.place = p.place THEN if(p.time = given, 'given', 'unwrapped')
            WHEN arrival_s IS NULL THEN 'untimed' ELSE 'estimated' END AS status
FROM placed p
ASOF LEFT JOIN kept a ON a.trip_id = p.trip_id AND p.place >= a.place
ASOF LEFT JOIN kept b ON b.trip_id = p.trip_id AND p.place <= b.place
