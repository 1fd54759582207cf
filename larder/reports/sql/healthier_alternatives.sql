-- uses: product_members
WITH narrowest AS (
    SELECT id, arg_max(member_name, last_place) AS category_name FROM product_members WHERE kind = 'category' GROUP BY id
), shelved AS (
    SELECT id, member_name AS country_code, category_name, nutriscore_grade AS grade, energy_100g AS energy
    FROM product_members JOIN narrowest USING (id)
    WHERE kind = 'country' AND isfinite(energy_100g)
)
SELECT p.id AS product_id, p.country_code, p.category_name, p.grade AS nutriscore_grade,
       a.id AS alternative_id, a.grade AS alternative_grade, a.energy AS alternative_energy
FROM shelved p
LEFT JOIN shelved a ON a.country_code = p.country_code AND a.category_name = p.category_name AND a.grade < p.grade
WHERE p.grade IN ('D', 'E')
QUALIFY row_number() OVER (PARTITION BY p.id, p.country_code ORDER BY abs(a.energy - p.energy), a.grade, a.id) = 1
