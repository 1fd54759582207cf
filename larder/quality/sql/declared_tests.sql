SELECT table_name, column_name, unnest(test_names) AS test_name
FROM (
    VALUES ('stg_products', 'id', ['unique', 'not_null']), ('stg_brands', 'brand_name', ['not_null']),
           ('stg_categories', 'category_name', ['not_null']), ('stg_countries', 'country_code', ['not_null']),
           ('dim_product', 'product_sk', ['unique', 'unique_current', 'not_null']), ('dim_brand', 'brand_sk', ['unique']),
           ('dim_category', 'category_sk', ['unique']), ('dim_country', 'country_sk', ['unique']),
           ('fact_nutrition', 'fact_id', ['unique', 'not_null'])
) declared(table_name, column_name, test_names)
