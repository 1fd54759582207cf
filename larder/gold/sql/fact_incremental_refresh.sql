-- uses: fact_rows
WITH winners AS (
    FROM cleaned_rows
    WHERE epoch_us(loaded_at) // 86400000000 < (SELECT epoch_us(max(loaded_at)) // 86400000000 FROM products_raw)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, load_seq DESC) = 1
), old_fact AS (
    SELECT [product_sk, brand_sk, category_sk, country_sk] AS keys,
           struct_pack(energy_100g, sugars_100g, nutriscore_grade) AS earlier
    FROM (
        -- include: member_combinations
    )
), new_fact AS (
    SELECT [product_sk, brand_sk, category_sk, country_sk] AS keys,
           struct_pack(energy_100g, sugars_100g, nutriscore_grade) AS later
    FROM fact_rows
)
SELECT keys[1] AS product_sk, keys[2] AS brand_sk, keys[3] AS category_sk, keys[4] AS country_sk,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       unnest(coalesce(later, earlier))
FROM old_fact FULL JOIN new_fact USING (keys)
WHERE earlier IS DISTINCT FROM later
