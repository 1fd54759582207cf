-- uses: product_ingredients
SELECT ingredient, count(*) AS product_count,
       count(*) / (SELECT count(DISTINCT id) FROM product_ingredients) AS product_share,
       count(*) FILTER (ingredient = first_piece) AS leading_count, avg(sugars_100g) AS avg_sugars
FROM product_ingredients
GROUP BY ingredient
