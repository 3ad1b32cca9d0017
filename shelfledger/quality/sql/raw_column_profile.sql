SELECT table_name, column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(text IS NULL, n, 0))::BIGINT AS null_count,
    count(text) AS distinct_count,
    max(if(text IS NULL, 0, n)) AS top_value_rows,
    sum(if(trim(text, ' ') = '', n, 0)) FILTER (is_text)::BIGINT AS blank_count,
    max(length(text)) FILTER (is_text)::INTEGER AS max_length
FROM raw_value_counts
GROUP BY ALL
