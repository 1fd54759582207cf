-- The ten fields of each crawled product as text, in file order.
-- uses: page_objects
SELECT fetch_id, fetched_at, position,
       list_transform(
           json_extract_string(product, ['$.id', '$.code', '$.product_name', '$.brands', '$.countries', '$.categories',
               '$.ingredients_text', '$.nutriscore_grade', '$.nutriments.energy_100g', '$.nutriments.sugars_100g']),
           lambda value: coalesce(value, '')) AS f
FROM page_objects
