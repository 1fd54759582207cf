-- uses: product_members
WITH finest AS (
    SELECT id, coalesce(c.member_name, '(none)') AS category_name, coalesce(k.member_name, '(none)') AS country_code,
           coalesce(s.nutriscore_grade, '(none)') AS grade
    FROM stg_products s
    LEFT JOIN (FROM product_members WHERE kind = 'category') c USING (id)
    LEFT JOIN (FROM product_members WHERE kind = 'country') k USING (id)
), cells AS (FROM finest GROUP BY id, CUBE (category_name, country_code, grade))
SELECT category_name, country_code, grade AS nutriscore_grade, count(*) AS product_count,
       avg(energy_100g) AS avg_energy, avg(sugars_100g) AS avg_sugars
FROM cells JOIN stg_products USING (id)
GROUP BY category_name, country_code, grade
