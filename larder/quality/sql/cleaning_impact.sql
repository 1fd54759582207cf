-- uses: cleaned_values
WITH pairs AS (
    SELECT unnest(['id', 'code', 'product_name', 'brands', 'countries', 'categories', 'ingredients_text',
                   'nutriscore_grade', 'energy_100g', 'sugars_100g']) AS column_name,
           unnest([raw.id, raw.code, raw.product_name, raw.brands, raw.countries, raw.categories, raw.ingredients_text,
                   raw.nutriscore_grade, raw.energy_100g::VARCHAR, raw.sugars_100g::VARCHAR]) AS given,
           unnest([id, code, product_name, brands, countries, categories, ingredients_text,
                   nutriscore_grade, energy_100g::VARCHAR, sugars_100g::VARCHAR]) AS cleaned
    FROM cleaned_values
)
SELECT column_name, count(*) FILTER (coalesce(given, '') = '') AS missing_rows,
       count(*) FILTER (given <> '' AND coalesce(cleaned, '') = '') AS wiped_rows,
       count(*) FILTER (cleaned <> '' AND cleaned <> given) AS changed_rows,
       count(*) FILTER (cleaned <> '' AND cleaned = given) AS unchanged_rows
FROM pairs
GROUP BY column_name
