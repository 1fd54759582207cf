-- uses: product_members
SELECT member_name AS name, count(*) AS products FROM product_members WHERE kind = 'brand' GROUP BY name
