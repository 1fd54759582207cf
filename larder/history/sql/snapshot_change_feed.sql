-- uses: stg_products
WITH current_versions AS (
    FROM product_history
    WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, version_id DESC) = 1
), compared AS (
    SELECT id, h.version_id IS NULL AS is_new, s.load_seq IS NULL AS is_missing,
           concat_ws(',', if(s.code <> h.code, 'code', NULL), if(s.product_name <> h.product_name, 'product_name', NULL),
               if(s.brands <> h.brands, 'brands', NULL), if(s.countries <> h.countries, 'countries', NULL),
               if(s.categories <> h.categories, 'categories', NULL),
               if(s.ingredients_text <> h.ingredients_text, 'ingredients_text', NULL),
               if(s.nutriscore_grade IS DISTINCT FROM h.nutriscore_grade, 'nutriscore_grade', NULL),
               if(s.energy_100g IS DISTINCT FROM h.energy_100g, 'energy_100g', NULL),
               if(s.sugars_100g IS DISTINCT FROM h.sugars_100g, 'sugars_100g', NULL)) AS differing
    FROM stg_products s FULL JOIN current_versions h USING (id)
)
SELECT id,
       CASE WHEN is_new THEN 'new' WHEN is_missing THEN 'missing'
            WHEN regexp_matches(differing, 'code|product_name|ingredients_text|nutriscore_grade') THEN 'changed'
            WHEN differing <> '' THEN 'untracked' ELSE 'unchanged' END AS change_type,
       if(is_new OR is_missing, '', differing) AS changed_columns
FROM compared
