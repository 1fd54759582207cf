-- uses: product_ingredients
WITH used AS (
    SELECT id, ingredient, count(*) OVER (PARTITION BY ingredient) AS products, count(DISTINCT id) OVER () AS total
    FROM product_ingredients
)
SELECT a.ingredient AS ingredient_a, b.ingredient AS ingredient_b, count(*) AS pair_count, a.products AS count_a,
       b.products AS count_b, count(*) * a.total / (a.products * b.products) AS lift
FROM used a JOIN used b ON a.id = b.id AND a.ingredient < b.ingredient
GROUP BY a.ingredient, b.ingredient, a.products, b.products, a.total
HAVING count(*) >= 5 AND count(*) * 1000 >= a.total
