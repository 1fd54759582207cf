-- uses: product_members
WITH lists AS (
    SELECT id, list(member_name ORDER BY member_name) FILTER (kind = 'brand') AS brand_names,
           list(member_name ORDER BY member_name) FILTER (kind = 'category') AS category_names,
           list(member_name ORDER BY member_name) FILTER (kind = 'country') AS country_codes
    FROM product_members
    GROUP BY id
), stored AS (SELECT id, count(*) AS versions, min(valid_from) AS first_valid_from FROM product_history GROUP BY id)
SELECT id AS product_id, md5(id) AS product_sk, code, product_name, nutriscore_grade, energy_100g, sugars_100g,
       coalesce(brand_names, []) AS brand_names, coalesce(category_names, []) AS category_names,
       coalesce(country_codes, []) AS country_codes, coalesce(versions, 0) AS stored_versions, first_valid_from
FROM stg_products LEFT JOIN lists USING (id) LEFT JOIN stored USING (id)
