-- Folding the twelve misfolded letters the legacy way first leaves the corrected map nothing to do on them.
-- uses: cleaned_values
WITH uncleaned AS (
    SELECT r.* REPLACE (translate(product_name, accented, legacy) AS product_name,
                        translate(lower(brands), accented, legacy) AS brands,
                        translate(lower(categories), accented, legacy) AS categories,
                        translate(lower(ingredients_text), accented, legacy) AS ingredients_text)
    FROM products_raw r, accent_maps
), both_ways AS (
    SELECT load_seq, unnest(['product_name', 'brands', 'categories', 'ingredients_text']) AS column_name,
           unnest([c.product_name, c.brands, c.categories, c.ingredients_text]) AS corrected_value,
           unnest([l.product_name, l.brands, l.categories, l.ingredients_text]) AS legacy_value
    FROM cleaned_values c
    JOIN (
        -- include: cleaning_rules
    ) l USING (load_seq)
)
FROM both_ways WHERE corrected_value <> legacy_value
