-- uses: fact_rows, open_names
WITH known AS (SELECT kind, md5(member_name) AS key FROM open_names),
looked_up AS (
    SELECT * REPLACE (
        (SELECT key FROM known WHERE kind = 'product' AND key = product_sk) AS product_sk,
        (SELECT key FROM known WHERE kind = 'brand' AND key = brand_sk) AS brand_sk,
        (SELECT key FROM known WHERE kind = 'category' AND key = category_sk) AS category_sk,
        (SELECT key FROM known WHERE kind = 'country' AND key = country_sk) AS country_sk)
    FROM fact_rows
), newest AS (
    FROM looked_up
    QUALIFY 1 = row_number() OVER (PARTITION BY product_sk, brand_sk, category_sk, country_sk
                                   ORDER BY load_time DESC, load_seq DESC)
)
SELECT row_number() OVER (
           ORDER BY product_sk NULLS LAST, brand_sk NULLS LAST, category_sk NULLS LAST, country_sk NULLS LAST) AS fact_id,
       * EXCLUDE (load_seq)
FROM newest
