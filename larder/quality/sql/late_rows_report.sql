-- uses: stg_products
WITH assessed AS (
    SELECT *, (epoch_us(loaded_at) - epoch_us(crawled_at)) / 1e6 AS delay,
           load_seq IN (SELECT load_seq FROM stg_products) AND crawled_at < max(crawled_at) OVER (PARTITION BY id) AS is_stale
    FROM cleaned_rows
)
SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_day, count(*) AS row_count,
       count(*) - count(crawled_at) AS undated_rows, count(*) FILTER (delay > 86400) AS late_rows,
       max(delay) AS max_delay_seconds, count(*) FILTER (is_stale) AS stale_winners
FROM assessed
GROUP BY load_day
