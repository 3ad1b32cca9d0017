WITH headers AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS raw_name
    FROM csv_lines
    WHERE line_no = 1
), named AS (
    SELECT *,
        if(starts_with(raw_name, '_'), raw_name, raw_name
            .regexp_replace('(.)([A-Z][a-z]+)', '\1_\2', 'g')
            .regexp_replace('([a-z0-9])([A-Z])', '\1_\2', 'g')
            .lower()
            .regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        ) AS column_name
    FROM headers
)
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides FROM named
