-- The column rules, applied to every row of uncleaned. The row as it came stays available as raw.
WITH folded AS (
    SELECT u.* REPLACE (
               translate(product_name, accented, plain) AS product_name,
               translate(lower(brands), accented, plain) AS brands,
               upper(replace(countries, 'ß', 'ss')) AS countries,
               translate(lower(categories), accented, plain) AS categories,
               translate(lower(ingredients_text), accented, plain) AS ingredients_text,
               upper(trim(nutriscore_grade, ' ')) AS nutriscore_grade),
           u AS raw
    FROM uncleaned u, accent_maps
), filtered AS (
    SELECT * REPLACE (
        lower(code) AS code,
        regexp_replace(regexp_replace(product_name, '[^[:alnum:][:space:]-]', '', 'g'), '[[:space:]]+', ' ', 'g')
            AS product_name,
        regexp_replace(brands, '[^a-z0-9,[:space:]-]', '', 'g') AS brands,
        regexp_replace(countries, '[^A-Z0-9,[:space:]-]', '', 'g') AS countries,
        regexp_replace(categories, '[^a-z0-9,[:space:]-]', '', 'g') AS categories,
        regexp_replace(ingredients_text, '[[:space:]]+', ' ', 'g') AS ingredients_text,
        if(regexp_full_match(nutriscore_grade, '[A-E]'), nutriscore_grade, NULL) AS nutriscore_grade,
        if(energy_100g > 0, energy_100g, NULL) AS energy_100g,
        if(sugars_100g >= 0, sugars_100g, NULL) AS sugars_100g)
    FROM folded
)
SELECT coalesce(trim(COLUMNS('^(id|code|product_name|brands|countries|categories|ingredients_text)$'), ' '), ''),
       * EXCLUDE (id, code, product_name, brands, countries, categories, ingredients_text)
FROM filtered
