WITH labelled AS (FROM product_history WHERE id <> ''),
steps AS (
    SELECT *, lag(pieces) OVER (PARTITION BY id ORDER BY valid_from, version_id) AS earlier
    FROM (
        -- include: label_pieces
    )
), either AS (
    SELECT *, unnest(list_distinct(pieces || earlier)) AS ingredient FROM steps WHERE len(pieces) > 0 AND len(earlier) > 0
)
SELECT version_id, ingredient, id, if(list_contains(pieces, ingredient), 'added', 'removed') AS change_type, valid_from
FROM either
WHERE list_contains(pieces, ingredient) <> list_contains(earlier, ingredient)
