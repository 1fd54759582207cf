-- Each product of winners with every combination of its members; an empty list gives one null.
WITH listed AS (
    SELECT DISTINCT id, kind, md5(name) AS key
    FROM (
        SELECT id, kind, trim(unnest(string_split(list, ',')), ' ') AS name
        FROM (SELECT id, unnest([1, 2, 3]) AS kind, unnest([brands, categories, countries]) AS list FROM winners)
    )
    WHERE name <> ''
)
SELECT md5(id) AS product_sk, b.key AS brand_sk, c.key AS category_sk, k.key AS country_sk,
       energy_100g, sugars_100g, nutriscore_grade, loaded_at AS load_time, load_seq
FROM winners
LEFT JOIN (FROM listed WHERE kind = 1) b USING (id)
LEFT JOIN (FROM listed WHERE kind = 2) c USING (id)
LEFT JOIN (FROM listed WHERE kind = 3) k USING (id)
