-- The non-empty items of every raw row's cleaned lists, with their place in the list.
-- uses: cleaned_values
WITH lists AS (
    SELECT load_seq, unnest(['brand', 'category', 'country']) AS kind,
           string_split(unnest([brands, categories, countries]), ',') AS items
    FROM cleaned_values
)
FROM (SELECT load_seq, kind, generate_subscripts(items, 1) AS place, trim(unnest(items), ' ') AS member_name FROM lists)
WHERE member_name <> ''
