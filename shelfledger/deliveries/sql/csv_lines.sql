-- Every non-empty line with its unquoted fields, which are null if the line is not well formed.
WITH split AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM raw_csv_files
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line FROM split
)
SELECT file_id, line_no,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) END AS fields
FROM numbered
WHERE line != ''
