-- uses: fact_rows
WITH sizes AS (
    SELECT id AS product_id, count(DISTINCT brand_sk)::INTEGER AS brand_count,
           count(DISTINCT category_sk)::INTEGER AS category_count, count(DISTINCT country_sk)::INTEGER AS country_count,
           count(*) AS fact_rows
    FROM stg_products JOIN fact_rows ON product_sk = md5(id)
    GROUP BY id
)
SELECT (row_number() OVER largest_first)::INTEGER AS position, *,
       sum(fact_rows) OVER largest_first / sum(fact_rows) OVER () AS cumulative_share
FROM sizes
WINDOW largest_first AS (ORDER BY fact_rows DESC, product_id)
QUALIFY position <= 100
