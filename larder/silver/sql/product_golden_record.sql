-- uses: stg_products
WITH texts AS (
    SELECT id, load_seq, loaded_at, nutriscore_grade, energy_100g, sugars_100g,
           nullif(COLUMNS('^(code|product_name|brands|countries|categories|ingredients_text)$'), '')
    FROM cleaned_rows
    WHERE id <> ''
), golden AS (
    SELECT id, arg_max(COLUMNS(* EXCLUDE (id, load_seq, loaded_at)), (loaded_at, load_seq)), count(*) AS sightings
    FROM texts
    GROUP BY id
)
SELECT id, coalesce(g.code, '') AS code, g.product_name, coalesce(g.brands, '') AS brands,
       coalesce(g.countries, '') AS countries, coalesce(g.categories, '') AS categories,
       coalesce(g.ingredients_text, '') AS ingredients_text, g.nutriscore_grade, g.energy_100g, g.sugars_100g, sightings,
       list_count([if(s.code = '', g.code, NULL), if(s.brands = '', g.brands, NULL),
                   if(s.countries = '', g.countries, NULL), if(s.categories = '', g.categories, NULL),
                   if(s.ingredients_text = '', g.ingredients_text, NULL),
                   if(s.nutriscore_grade IS NULL, g.nutriscore_grade, NULL),
                   if(s.energy_100g IS NULL, g.energy_100g::VARCHAR, NULL),
                   if(s.sugars_100g IS NULL, g.sugars_100g::VARCHAR, NULL)])::INTEGER AS filled_columns
FROM golden g JOIN stg_products s USING (id)
