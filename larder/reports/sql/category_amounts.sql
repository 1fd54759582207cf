-- The finite amounts of the staged products, once in each of their categories.
-- uses: product_members
FROM (
    SELECT member_name AS category_name, unnest(['energy_100g', 'sugars_100g']) AS measure, id AS product_id,
           unnest([energy_100g, sugars_100g]) AS amount
    FROM product_members
    WHERE kind = 'category'
)
WHERE isfinite(amount)
