-- uses: fact_rows, dim_product
SELECT layer, row_count
FROM (VALUES ('RAW', (SELECT count(*) FROM products_raw)),
             ('SILVER - Products', (SELECT count(*) FROM stg_products)),
             ('GOLD - Fact', (SELECT count(*) FROM fact_rows)),
             ('GOLD - Dim Product', (SELECT count(*) FROM dim_product))) counts(layer, row_count)
