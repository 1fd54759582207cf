SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_day, check_type, key_value,
       count(*) AS occurrence_count, count(*) - 1 AS duplicate_count
FROM (
    SELECT loaded_at, 'RAW - By ID' AS check_type, id AS key_value FROM products_raw
    UNION ALL
    SELECT loaded_at, 'RAW - By Code', code FROM products_raw WHERE code <> ''
)
GROUP BY ALL
HAVING count(*) > 1
