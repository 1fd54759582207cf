-- Every raw row with its columns cleaned.
-- uses: accent_maps
WITH uncleaned AS (FROM products_raw)
FROM (
    -- include: cleaning_rules
)
