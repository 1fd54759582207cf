-- uses: page_objects
SELECT to_timestamp(epoch_us(fetched_at) // 300000000 * 300) AS window_start, count(*) AS fetches,
       count(*) FILTER (is_good) AS good_fetches, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IS NULL) AS no_response,
       count(*) FILTER (NOT is_good AND http_status <> 429) AS other_failures,
       count(*) FILTER (attempt > 1) AS retries, coalesce(sum(objects), 0)::BIGINT AS products
FROM assessed_fetches LEFT JOIN (SELECT fetch_id, count(*) AS objects FROM page_objects GROUP BY fetch_id) USING (fetch_id)
GROUP BY window_start
