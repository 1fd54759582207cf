-- uses: brand_typo_pairs
WITH RECURSIVE links AS (
    SELECT variant_name, first(main_name ORDER BY main_products DESC, main_name) AS main_name
    FROM brand_typo_pairs
    WHERE main_products >= 3 * variant_products
    GROUP BY variant_name
), followed(brand_name, products, merged_name) AS (
    SELECT name, products, name FROM brand_sizes
    UNION ALL
    SELECT brand_name, products, main_name FROM followed JOIN links ON variant_name = merged_name
)
SELECT *, count(*) OVER (PARTITION BY merged_name) AS merged_spellings
FROM followed
WHERE merged_name NOT IN (SELECT variant_name FROM links)
