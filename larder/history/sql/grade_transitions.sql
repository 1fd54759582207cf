WITH spells AS (
    SELECT id, valid_from, version_id, coalesce(nutriscore_grade, 'none') AS grade
    FROM product_history
    QUALIFY grade IS DISTINCT FROM lag(grade) OVER (PARTITION BY id ORDER BY valid_from, version_id)
), moves AS (
    SELECT id, grade AS from_grade, lead(grade) OVER timeline AS to_grade,
           (epoch_us(lead(valid_from) OVER timeline) - epoch_us(valid_from)) / 86400e6 AS days
    FROM spells
    WINDOW timeline AS (PARTITION BY id ORDER BY valid_from, version_id)
)
SELECT from_grade, to_grade, count(*) AS transitions, count(DISTINCT id) AS products, avg(days) AS avg_days
FROM moves
WHERE to_grade IS NOT NULL
GROUP BY ALL
