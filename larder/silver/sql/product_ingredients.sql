-- uses: stg_products
WITH labelled AS (FROM stg_products)
SELECT id, sugars_100g, pieces[1] AS first_piece, unnest(list_distinct(pieces)) AS ingredient
FROM (
    -- include: label_pieces
)
