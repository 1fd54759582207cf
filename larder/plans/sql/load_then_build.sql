-- uses: snap_products, facts_after_load
WITH run AS (SELECT TIMESTAMPTZ '2026-01-02 00:00:00+00' AS run_time),
versions AS (FROM snap_products),
incoming AS (FROM staged_after_load)
SELECT md5(id) AS product_sk, id AS product_id, code, product_name, ingredients_text, nutriscore_grade,
       valid_from, valid_to, valid_to IS NULL AS is_current,
       (SELECT count(*) FROM facts_after_load f WHERE f.product_sk = md5(id)) AS fact_rows
FROM (
    -- include: merged_versions
)
