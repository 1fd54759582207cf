-- uses: brand_sizes
WITH RECURSIVE listed AS (SELECT id, member_name AS name FROM product_members WHERE kind = 'brand'),
links AS (SELECT a.name AS source, b.name AS target FROM listed a JOIN listed b USING (id) GROUP BY ALL HAVING count(*) > 1),
reached(brand_name, name) AS (
    SELECT name, name FROM brand_sizes
    UNION
    SELECT brand_name, target FROM reached JOIN links ON source = name
)
SELECT brand_name, first(name ORDER BY products DESC, name) AS family_name, count(DISTINCT name) AS family_brands,
       count(DISTINCT id) AS family_products
FROM reached JOIN brand_sizes USING (name) JOIN listed USING (name)
GROUP BY brand_name
