-- The rows of labelled, with the kept pieces of their label in order.
SELECT *,
       list_filter(list_transform(regexp_split_to_array(ingredients_text, '[,;()]'), lambda piece: trim(piece, ' ._')),
                   lambda piece: regexp_matches(piece, '[a-z]')) AS pieces
FROM labelled
