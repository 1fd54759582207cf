-- uses: dim_product
SELECT check_type, key_value, count(*) AS occurrence_count, count(*) - 1 AS duplicate_count
FROM (
    SELECT 'RAW - By ID' AS check_type, id AS key_value FROM products_raw
    UNION ALL SELECT 'RAW - By Code', code FROM products_raw WHERE code <> ''
    UNION ALL SELECT 'SILVER - By ID', id FROM stg_products
    UNION ALL SELECT 'GOLD - By Product SK', product_sk FROM dim_product WHERE is_current
)
GROUP BY ALL
HAVING count(*) > 1
