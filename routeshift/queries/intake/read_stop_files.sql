-- uses: delivered_lines
SELECT * REPLACE (try_cast(stop_lat AS DOUBLE) AS stop_lat, try_cast(stop_lon AS DOUBLE) AS stop_lon)
FROM (
    SELECT file_id, line_no,
           fields[list_position(header, 'stop_id')] AS stop_id,
           fields[list_position(header, 'stop_code')] AS stop_code,
           fields[list_position(header, 'stop_name')] AS stop_name,
           fields[list_position(header, 'stop_lat')] AS stop_lat,
           fields[list_position(header, 'stop_lon')] AS stop_lon,
           fields[list_position(header, 'platform_code')] AS platform_code
    FROM delivered_lines
    WHERE file_name = 'stops.txt'
) AS texts
WHERE stop_id IS NOT NULL
  AND coalesce(texts.stop_lat, '0') SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
  AND coalesce(texts.stop_lon, '0') SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
