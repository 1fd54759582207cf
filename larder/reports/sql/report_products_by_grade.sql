-- uses: dim_product, fact_rows
SELECT product_name, nutriscore_grade, count(*) AS brand_count
FROM dim_product JOIN (SELECT product_sk FROM fact_rows) USING (product_sk)
WHERE is_current
GROUP BY ALL
