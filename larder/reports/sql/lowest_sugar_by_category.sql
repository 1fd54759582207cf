-- uses: product_members
SELECT member_name AS category_name,
       (row_number() OVER (PARTITION BY member_name ORDER BY sugars_100g, energy_100g NULLS LAST, id))::INTEGER AS position,
       id AS product_id, product_name, sugars_100g, energy_100g, nutriscore_grade
FROM product_members
WHERE kind = 'category' AND sugars_100g IS NOT NULL
QUALIFY position <= 10
