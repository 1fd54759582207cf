-- uses: page_texts, decimal_number
SELECT fetch_id, position, f[1] AS id, f[2] AS code, f[3] AS product_name, f[4] AS brands, f[5] AS countries,
       f[6] AS categories, f[7] AS ingredients_text, f[8] AS nutriscore_grade,
       CASE WHEN regexp_full_match(f[9], decimal_pattern) THEN f[9]::DOUBLE END AS energy_100g,
       CASE WHEN regexp_full_match(f[10], decimal_pattern) THEN f[10]::DOUBLE END AS sugars_100g
FROM page_texts, decimal_number
