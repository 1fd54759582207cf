-- uses: cleaned_rows
WITH observed AS (
    SELECT *, coalesce(crawled_at, loaded_at) AS valid_from,
           [code, product_name, ingredients_text, nutriscore_grade] AS state
    FROM cleaned_rows
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY id, valid_from)
), opened AS (
    FROM observed QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       code, product_name, ingredients_text, nutriscore_grade
FROM opened
