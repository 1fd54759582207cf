-- uses: assessed_fetches
WITH expected AS (
    SELECT crawl_id, unnest(generate_series(1, max(page_no))) AS page_no FROM api_pages GROUP BY crawl_id
), missing AS (
    SELECT crawl_id, page_no, count(fetch_id) AS fetches,
           page_no - row_number() OVER (PARTITION BY crawl_id ORDER BY page_no) AS run
    FROM expected LEFT JOIN assessed_fetches USING (crawl_id, page_no)
    GROUP BY crawl_id, page_no
    HAVING NOT coalesce(bool_or(is_good), false)
)
SELECT crawl_id, min(page_no)::INTEGER AS first_page, max(page_no)::INTEGER AS last_page,
       sum(fetches)::BIGINT AS failed_fetches
FROM missing
GROUP BY crawl_id, run
