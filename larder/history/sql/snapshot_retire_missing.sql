-- uses: stg_products
WITH run AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS run_time),
broken AS (
    SELECT sweep_at FROM sweep_crawls WHERE finished_at IS NULL
    UNION
    SELECT sweep_at FROM (SELECT *, unnest(generate_series(1, page_count)) AS page_no FROM sweep_crawls)
    ANTI JOIN sweep_pages USING (crawl_id, page_no)
), cut AS (SELECT max(sweep_at) FROM sweep_crawls ANTI JOIN broken USING (sweep_at)),
present AS (
    SELECT coalesce(trim(id, ' '), '')
    FROM (
        SELECT id FROM products_raw WHERE coalesce(crawled_at, loaded_at) >= (FROM cut)
        UNION SELECT unnest(product_ids) FROM sweep_pages JOIN sweep_crawls USING (crawl_id) WHERE sweep_at >= (FROM cut)
    )
), incoming AS (FROM stg_products WHERE (FROM cut) IS NULL OR id IN (FROM present)),
versions AS (
    SELECT * EXCLUDE (version_id), valid_to IS NULL AND (FROM cut) IS NOT NULL AND id NOT IN (FROM present) AS is_gone
    FROM product_history
)
SELECT * EXCLUDE (is_gone) REPLACE (if(is_gone, (FROM run), valid_to) AS valid_to), coalesce(is_gone, false) AS retired
FROM (
    -- include: merged_versions
)
