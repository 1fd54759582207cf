-- uses: fact_rows
SELECT row_number() OVER (ORDER BY product_sk, brand_sk NULLS LAST, category_sk NULLS LAST, country_sk NULLS LAST)
           AS fact_id,
       * EXCLUDE (load_seq)
FROM fact_rows
