-- uses: assessed_fetches
WITH paused AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY crawl_id ORDER BY fetched_at)) AS pause
    FROM assessed_fetches
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY crawl_id ORDER BY fetched_at) AS session_no FROM paused
)
SELECT crawl_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_fetches,
       min(page_no) AS first_page, max(page_no) AS last_page
FROM numbered
GROUP BY crawl_id, session_no
