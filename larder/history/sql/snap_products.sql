-- uses: stg_products
WITH run AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS run_time),
versions AS (SELECT * EXCLUDE (version_id) FROM product_history),
incoming AS (FROM stg_products)
FROM (
    -- include: merged_versions
)
