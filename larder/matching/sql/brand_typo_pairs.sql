-- uses: brand_sizes
SELECT m.name AS main_name, v.name AS variant_name, m.products AS main_products, v.products AS variant_products
FROM brand_sizes m JOIN brand_sizes v ON m.products > v.products OR (m.products = v.products AND m.name < v.name)
WHERE length(m.name) >= 6 AND length(v.name) >= 6 AND levenshtein(m.name, v.name) = 1
