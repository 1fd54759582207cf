-- uses: category_amounts
WITH quartiles AS (
    SELECT category_name, measure, list(amount ORDER BY amount)[ceil(count(*) / 4)::INTEGER] AS q1,
           list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::INTEGER] AS q3
    FROM category_amounts
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT *, if(amount < q1, 'low', 'high') AS side
FROM category_amounts JOIN quartiles USING (category_name, measure)
WHERE amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1)
