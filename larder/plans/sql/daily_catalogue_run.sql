-- uses: accent_maps, accepted_records, page_texts
WITH crawled AS (
    SELECT * REPLACE (list_transform(f, lambda field: nullif(nullif(field, ''), 'NULL')) AS f) FROM page_texts
), uncleaned AS (
    SELECT 1 AS source, * FROM products_raw
    UNION ALL BY NAME
    SELECT 2 AS source, * RENAME (landed_at AS loaded_at, record_no AS load_seq) FROM accepted_records
    UNION ALL BY NAME
    SELECT 3 AS source, fetched_at AS loaded_at, fetch_id, position AS load_seq, f[1] AS id, f[3] AS product_name,
           f[4] AS brands, f[5] AS countries, f[6] AS categories,
           try_cast(f[9] AS DOUBLE) AS energy_100g, try_cast(f[10] AS DOUBLE) AS sugars_100g
    FROM crawled, decimal_number
    WHERE regexp_full_match(coalesce(f[9], '0'), decimal_pattern) AND regexp_full_match(coalesce(f[10], '0'), decimal_pattern)
), winners AS (
    FROM (
        -- include: cleaning_rules
    )
    WHERE product_name <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY id
                                   ORDER BY source DESC, loaded_at DESC, file_path DESC, fetch_id DESC, load_seq DESC)
)
SELECT brand_name, count(*) AS fact_rows, avg(energy_100g) AS avg_energy, avg(sugars_100g) AS avg_sugars
FROM (SELECT DISTINCT trim(unnest(string_split(brands, ',')), ' ') AS brand_name FROM winners)
JOIN (
    -- include: member_combinations
) ON brand_sk = md5(brand_name)
GROUP BY brand_name
