-- uses: accent_maps
WITH dropped AS (
    SELECT load_seq, unnest(['product_name', 'brands', 'categories', 'countries']) AS column_name,
           unnest([regexp_extract_all(translate(product_name, accented, plain), '[^[:alnum:][:space:]-]'),
                   regexp_extract_all(translate(lower(brands), accented, plain), '[^a-z0-9,[:space:]-]'),
                   regexp_extract_all(translate(lower(categories), accented, plain), '[^a-z0-9,[:space:]-]'),
                   regexp_extract_all(upper(replace(countries, 'ß', 'ss')), '[^A-Z0-9,[:space:]-]')]) AS characters
    FROM products_raw, accent_maps
)
SELECT column_name, code_point, count(*) AS occurrences, count(DISTINCT load_seq) AS row_count
FROM (SELECT *, unicode(unnest(characters)) AS code_point FROM dropped)
GROUP BY ALL
