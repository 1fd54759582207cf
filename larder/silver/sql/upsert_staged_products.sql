-- uses: stg_products, accepted_records
WITH uncleaned AS (FROM accepted_records),
incoming AS (
    SELECT * EXCLUDE (raw, file_path, record_no, landed_at)
    FROM (
        -- include: cleaning_rules
    )
    WHERE product_name <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_path DESC, record_no DESC) = 1
), stored AS (SELECT * EXCLUDE (loaded_at, load_seq) FROM stg_products)
SELECT i.*, CASE WHEN s.id IS NULL THEN 'inserted' WHEN i IS DISTINCT FROM s THEN 'updated' ELSE 'confirmed' END AS action
FROM incoming i LEFT JOIN stored s ON i.id = s.id
UNION ALL
SELECT *, 'untouched' FROM stored ANTI JOIN incoming USING (id)
