WITH unlisted AS (
    SELECT brand, description, count(*) AS sales_rows
    FROM silver_sales ANTI JOIN silver_purchase_prices USING (brand, description)
    WHERE description IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT brand, u.description, p.description AS listed_description, price, sales_rows,
        regexp_extract_all(regexp_replace(trim(lower(u.description), ' '), ' +', ' ', 'g'), '(?s).') AS a,
        regexp_extract_all(regexp_replace(trim(lower(p.description), ' '), ' +', ' ', 'g'), '(?s).') AS b
    FROM unlisted u JOIN silver_purchase_prices p USING (brand)
), lettered AS (
    SELECT *, list_sort(list_distinct(a || b)) AS alphabet FROM pairs
), measured AS (
    -- DuckDB counts bytes, so every code point of a pair is first given a single-byte stand-in.
    SELECT *, levenshtein(
        array_to_string(list_transform(a, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(b, lambda c: chr(list_position(alphabet, c))), '')
    )::INTEGER AS distance
    FROM lettered
)
SELECT brand, description, listed_description, distance, price, sales_rows
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY brand, description ORDER BY distance, listed_description) = 1
