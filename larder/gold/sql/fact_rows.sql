-- uses: stg_products
WITH winners AS (FROM stg_products)
FROM (
    -- include: member_combinations
)
