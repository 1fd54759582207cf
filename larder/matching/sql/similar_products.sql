-- uses: product_ingredients, product_members
WITH recipes AS (
    SELECT id, list(ingredient) AS names FROM product_ingredients WHERE id <> '' GROUP BY id HAVING count(*) >= 5
), listed AS (SELECT id, member_name, names FROM recipes JOIN product_members USING (id) WHERE kind = 'brand'),
compared AS (
    SELECT a.id AS id_a, b.id AS id_b, len(list_distinct(a.names || b.names)) AS either,
           len(a.names) + len(b.names) - either AS shared
    FROM listed a JOIN listed b ON a.member_name = b.member_name AND a.id < b.id
)
SELECT DISTINCT id_a, id_b, shared::INTEGER AS shared_ingredients, shared / either AS similarity
FROM compared
WHERE 5 * shared >= 4 * either
