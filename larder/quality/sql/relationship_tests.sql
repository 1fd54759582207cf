-- uses: fact_rows, open_names
WITH kinds AS (SELECT unnest(['product', 'brand', 'category', 'country']) AS kind),
held AS (
    SELECT unnest(['product', 'brand', 'category', 'country']) AS kind,
           unnest([product_sk, brand_sk, category_sk, country_sk]) AS key
    FROM fact_rows
), assessed AS (
    SELECT held.kind, key, key IS NOT NULL AND member_name IS NULL AS is_orphan
    FROM held LEFT JOIN open_names ON held.kind = open_names.kind AND key = md5(member_name)
)
SELECT kind || '_sk' AS column_name, count(is_orphan) AS fact_rows, count(is_orphan) - count(key) AS null_rows,
       count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT key) FILTER (is_orphan) AS orphan_keys,
       orphan_rows = 0 AS passed
FROM kinds LEFT JOIN assessed USING (kind)
GROUP BY kind
