-- uses: cleaned_rows
WITH nightly AS (
    SELECT *, to_timestamp((epoch_us(loaded_at) // 86400000000 + 1) * 86400) AS valid_from,
           [code, product_name, ingredients_text, nutriscore_grade] AS state
    FROM cleaned_rows
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY loaded_at DESC, load_seq DESC) = 1
), opened AS (
    FROM nightly QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT * EXCLUDE (load_seq, crawled_at, loaded_at, state, valid_from),
       (row_number() OVER timeline)::INTEGER AS version_no, valid_from, lead(valid_from) OVER timeline AS valid_to
FROM opened
WINDOW timeline AS (PARTITION BY id ORDER BY valid_from)
