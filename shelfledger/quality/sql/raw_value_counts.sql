-- How often each column of the six extracts holds each value, as text. Every column has a row for null.
-- Adding 0 spells a negative zero like the zero that it equals.
WITH sales AS (
    SELECT * REPLACE (sales_dollars + 0.0 AS sales_dollars, sales_price + 0.0 AS sales_price) FROM raw_sales
), cells AS (
    SELECT 'raw_sales' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_purchases', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_purchases) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_prices', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_prices) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_begin_inventory', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_begin_inventory) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_end_inventory', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_end_inventory) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_invoices', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_invoices) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
), tallies AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN (
        'raw_sales', 'raw_purchases', 'raw_prices', 'raw_begin_inventory', 'raw_end_inventory', 'raw_invoices'
    )
)
SELECT table_name, column_name, is_text, text, sum(n)::BIGINT AS n
FROM (FROM tallies UNION ALL SELECT table_name, column_name, NULL, 0 FROM declared)
JOIN declared USING (table_name, column_name)
GROUP BY ALL
