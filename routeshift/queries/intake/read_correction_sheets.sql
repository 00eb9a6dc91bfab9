-- uses: delivered_lines
SELECT file_id, line_no,
       fields[list_position(header, 'source')] AS source,
       fields[list_position(header, 'stop_id')] AS stop_id,
       fields[list_position(header, 'stop_code')] AS stop_code,
       fields[list_position(header, 'notes')] AS notes
FROM delivered_lines
WHERE file_name = 'null_code_fixes.csv' AND source = 'revised-2025-04'
