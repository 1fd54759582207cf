-- The true numbers that the daily sketches estimate.
-- uses: cleaned_rows, row_members
WITH seen AS (
    SELECT id, member_name AS country_code, make_timestamp(epoch_us(loaded_at))::DATE AS day
    FROM cleaned_rows JOIN row_members USING (load_seq)
    WHERE id <> '' AND kind = 'country'
)
SELECT country_code, grain, period_start, count(*) AS row_count, count(DISTINCT id) AS products
FROM (
    SELECT *, unnest(['day', 'week', 'all']) AS grain, unnest([day, date_trunc('week', day)::DATE, NULL]) AS period_start
    FROM seen
)
GROUP BY ALL
