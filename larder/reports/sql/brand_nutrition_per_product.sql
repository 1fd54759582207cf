-- uses: product_members
WITH branded AS (SELECT member_name AS brand_name, * FROM product_members WHERE kind = 'brand'),
means AS (
    SELECT brand_name, count(*) AS product_count, avg(energy_100g) AS avg_energy, avg(sugars_100g) AS avg_sugars,
           median(sugars_100g) AS median_sugars, avg((nutriscore_grade <= 'B')::INTEGER) AS good_grade_share
    FROM branded
    GROUP BY brand_name
), breadth AS (
    SELECT brand_name, count(DISTINCT m.member_name) FILTER (m.kind = 'category') AS category_count,
           count(DISTINCT m.member_name) FILTER (m.kind = 'country') AS country_count
    FROM branded JOIN product_members m USING (id)
    GROUP BY brand_name
)
FROM means JOIN breadth USING (brand_name)
