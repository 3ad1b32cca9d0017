-- Every field of every good line of every accepted file.
WITH headers AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS width FROM csv_header_normalize
)
SELECT feed, file_id, line_no, column_name, nullif(fields[position], '') AS text
FROM csv_delivery_validation JOIN headers USING (file_id) JOIN csv_lines USING (file_id)
WHERE status = 'ok' AND line_no > 1 AND len(fields) = width
