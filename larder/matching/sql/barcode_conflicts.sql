-- uses: stg_products
SELECT code, count(*) AS product_count, count(DISTINCT product_name) AS name_count,
       count(DISTINCT nutriscore_grade) AS grade_count, first(id ORDER BY loaded_at DESC, load_seq DESC) AS newest_id
FROM stg_products
WHERE code <> ''
GROUP BY code
HAVING count(*) > 1
