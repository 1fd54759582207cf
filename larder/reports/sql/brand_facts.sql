-- Per brand, over its rows in the fact table.
-- uses: fact_rows, bridge_tables
SELECT brand_name, count(DISTINCT product_sk) AS product_count, count(*) AS fact_rows,
       avg(energy_100g) AS avg_energy, avg(sugars_100g) AS avg_sugars
FROM (SELECT DISTINCT member_name AS brand_name FROM bridge_tables WHERE kind = 'brand')
JOIN fact_rows ON brand_sk = md5(brand_name)
GROUP BY brand_name
