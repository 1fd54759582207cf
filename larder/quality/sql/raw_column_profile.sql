WITH texts AS (
    SELECT unnest(['id', 'code', 'product_name', 'brands', 'countries', 'categories', 'ingredients_text',
                   'nutriscore_grade']) AS column_name,
           unnest([id, code, product_name, brands, countries, categories, ingredients_text, nutriscore_grade]) AS value
    FROM products_raw
), numbers AS (
    SELECT unnest(['energy_100g', 'sugars_100g']) AS column_name, unnest([energy_100g, sugars_100g]) + 0 AS value
    FROM products_raw
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       max(equal) AS top_count, count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       max(length(value))::INTEGER AS max_length, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS equal FROM texts)
GROUP BY column_name
UNION ALL
SELECT column_name, count(*), count(*) - count(value), count(DISTINCT value), max(equal), NULL, NULL, min(value), max(value)
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS equal FROM numbers)
GROUP BY column_name
