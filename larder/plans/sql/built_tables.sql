-- One row for each row of the sixteen built tables, with the value of its tested column.
-- uses: dim_product, dim_list_members, bridge_tables, fact_nutrition
WITH plurals(kind, plural) AS (VALUES ('brand', 'brands'), ('category', 'categories'), ('country', 'countries'))
SELECT 'silver' AS layer, 'stg_products' AS table_name, id AS value, true AS is_current FROM stg_products
UNION ALL SELECT 'silver', 'stg_' || plural, member_name, true FROM stg_list_members JOIN plurals USING (kind)
UNION ALL SELECT 'snapshots', 'snap_products', id, true FROM snap_products
UNION ALL SELECT 'snapshots', 'snap_' || plural, member_name, true FROM snap_list_members JOIN plurals USING (kind)
UNION ALL SELECT 'gold', 'dim_product', product_sk, is_current FROM dim_product
UNION ALL SELECT 'gold', 'dim_' || kind, member_sk, is_current FROM dim_list_members
UNION ALL SELECT 'gold', 'bridge_product_' || kind, member_name, true FROM bridge_tables
UNION ALL SELECT 'gold', 'fact_nutrition', fact_id::VARCHAR, true FROM fact_nutrition
