WITH versions AS (
    SELECT *, lead(valid_from) OVER timeline AS next_from, state IS NOT DISTINCT FROM lag(state) OVER timeline AS is_same
    FROM (SELECT *, [code, product_name, ingredients_text, nutriscore_grade] AS state FROM product_history)
    WINDOW timeline AS (PARTITION BY id ORDER BY valid_from, version_id)
)
SELECT version_id, 'empty_interval' AS fault, id FROM versions WHERE valid_to <= valid_from
UNION ALL SELECT version_id, 'overlap', id FROM versions WHERE coalesce(valid_to, 'infinity') > next_from
UNION ALL SELECT version_id, 'gap', id FROM versions WHERE valid_to < next_from
UNION ALL SELECT version_id, 'no_change', id FROM versions WHERE is_same
UNION ALL SELECT version_id, 'last_closed', id FROM versions WHERE next_from IS NULL AND valid_to IS NOT NULL
