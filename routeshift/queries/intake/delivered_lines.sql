-- The data lines of all deliveries that are well quoted and as wide as their header.
WITH lines AS (
    SELECT file_id, file_name, exported_at, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts FROM feed_files)
), parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM lines
    WHERE line || ',' SIMILAR TO '(("([^"]|"")*"|[^",][^,]*)?,)+'
)
SELECT body.*, head.fields AS header
FROM parsed body JOIN parsed head ON head.file_id = body.file_id AND head.line_no = 1
WHERE body.line_no > 1 AND body.line <> '' AND len(body.fields) = len(head.fields)
