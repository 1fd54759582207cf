-- uses: assessed_fetches
WITH failures AS (
    SELECT *, lead(is_good) OVER same_page AS is_mended,
           (epoch_us(lead(fetched_at) OVER same_page) - epoch_us(fetched_at)) / 1e6 AS waited,
           CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status = 429 THEN 'rate_limited'
                ELSE 'other_failure' END AS failure_kind,
           CASE failure_kind WHEN 'no_response' THEN 15 WHEN 'rate_limited' THEN 10 ELSE 5 END * pow(2, attempt - 1)
               AS due_seconds
    FROM assessed_fetches
    WINDOW same_page AS (PARTITION BY crawl_id, page_no ORDER BY fetched_at, fetch_id)
    QUALIFY NOT is_good AND lead(attempt) OVER same_page = attempt + 1
)
SELECT failure_kind, attempt AS failed_attempt, due_seconds, count(*) AS retries,
       count(*) FILTER (waited < due_seconds) AS early_retries, count(*) FILTER (is_mended) AS successes,
       avg(waited) AS avg_wait_seconds
FROM failures
GROUP BY ALL
