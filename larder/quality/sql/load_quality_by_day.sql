-- uses: cleaned_values
WITH cells AS (
    SELECT make_timestamp(epoch_us(loaded_at))::DATE AS day,
           unnest(['product_name', 'brands', 'countries', 'categories', 'ingredients_text', 'nutriscore_grade',
                   'energy_100g', 'sugars_100g']) AS column_name,
           coalesce(unnest([product_name, brands, countries, categories, ingredients_text, nutriscore_grade,
                            energy_100g::VARCHAR, sugars_100g::VARCHAR]), '') = '' AS is_missing
    FROM cleaned_values
), days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS load_day FROM cells)
SELECT load_day, column_name, count(*) FILTER (day = load_day) AS row_count,
       count(*) FILTER (day = load_day AND is_missing) AS missing_rows,
       avg(is_missing::INTEGER) FILTER (day = load_day) AS missing_share,
       count(*) FILTER (load_day - day BETWEEN 1 AND 7) AS prior_rows,
       avg(is_missing::INTEGER) FILTER (load_day - day BETWEEN 1 AND 7) AS prior_share
FROM days, cells
GROUP BY load_day, column_name
