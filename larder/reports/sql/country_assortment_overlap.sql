-- uses: product_members
WITH sold AS (
    SELECT id, member_name AS country, count(*) OVER (PARTITION BY member_name) AS products
    FROM product_members
    WHERE kind = 'country'
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_products, a.products AS products_a,
       b.products AS products_b, count(*) / (a.products + b.products - count(*)) AS overlap
FROM sold a JOIN sold b ON a.id = b.id AND a.country < b.country
GROUP BY a.country, b.country, a.products, b.products
