-- uses: assessed_fetches
WITH saves AS (
    SELECT crawl_id, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.last_crawled_page') AS page
    FROM crawl_checkpoints
    QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY saved_at DESC, save_id DESC) = 1
), arrivals AS (
    SELECT crawl_id, list(DISTINCT page_no) FILTER (is_good) AS pages FROM assessed_fetches GROUP BY crawl_id
), crawls AS (
    SELECT crawl_id, coalesce(pages, []) AS arrived,
           CASE WHEN json_type(page) IN ('BIGINT', 'UBIGINT') THEN page::BIGINT ELSE 1 END AS resume_page
    FROM saves FULL JOIN arrivals USING (crawl_id)
)
SELECT crawl_id, resume_page,
       list_filter(range(1, len(arrived) + 2), lambda page: NOT list_contains(arrived, page))[1] AS safe_resume_page,
       len(list_filter(range(1, resume_page), lambda page: NOT list_contains(arrived, page))) AS pages_lost
FROM crawls
