-- The three stored member histories as one.
SELECT 'brand' AS kind, brand_name AS member_name, loaded_at, valid_from, valid_to FROM brand_history
UNION ALL
SELECT 'category', category_name, loaded_at, valid_from, valid_to FROM category_history
UNION ALL
SELECT 'country', country_code, loaded_at, valid_from, valid_to FROM country_history
