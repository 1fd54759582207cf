WITH single AS (
    SELECT *, [code, product_name, ingredients_text, nutriscore_grade] AS state
    FROM product_history
    QUALIFY version_id = max(version_id) OVER (PARTITION BY id, valid_from)
), changes AS (
    FROM single QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT version_id, id, code, product_name, ingredients_text, nutriscore_grade, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to
FROM changes
