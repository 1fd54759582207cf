WITH months AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS moment
    FROM (SELECT date_trunc('month', make_timestamp(epoch_us(valid_from)))::TIMESTAMP AS start FROM product_history)
), counted AS (
    SELECT moment::DATE AS month_start, coalesce(nutriscore_grade, 'none') AS grade
    FROM months
    JOIN product_history
      ON epoch_us(valid_from) <= epoch_us(moment) AND (valid_to IS NULL OR epoch_us(valid_to) > epoch_us(moment))
    QUALIFY row_number() OVER (PARTITION BY id, moment ORDER BY valid_from DESC, version_id DESC) = 1
)
SELECT month_start, grade, count(*) AS products, count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM counted
GROUP BY month_start, grade
