-- uses: stg_products
SELECT r.load_seq, r.id AS product_id,
       CASE WHEN coalesce(trim(r.raw.product_name, ' '), '') = '' THEN 'blank_name'
            WHEN r.product_name = '' THEN 'name_cleans_to_empty'
            WHEN r.load_seq = s.load_seq THEN 'kept'
            WHEN r.id = '' THEN 'blank_id_collapsed'
            WHEN (r.code, r.product_name, r.brands, r.countries, r.categories, r.ingredients_text, r.nutriscore_grade,
                  r.energy_100g, r.sugars_100g) IS NOT DISTINCT FROM
                 (s.code, s.product_name, s.brands, s.countries, s.categories, s.ingredients_text, s.nutriscore_grade,
                  s.energy_100g, s.sugars_100g) THEN 'repeat'
            ELSE 'superseded' END AS outcome,
       s.load_seq AS kept_load_seq
FROM cleaned_values r LEFT JOIN stg_products s ON r.id = s.id
