-- uses: built_tables, declared_tests
WITH counted AS (
    SELECT table_name, value, count(*) AS times, count(*) FILTER (is_current) AS current_times FROM built_tables GROUP BY ALL
)
SELECT table_name, column_name, test_name,
       coalesce(sum(CASE WHEN value IS NULL THEN if(test_name = 'not_null', times, 0)
                         WHEN test_name = 'unique' THEN (times > 1)::INTEGER
                         WHEN test_name = 'unique_current' THEN (current_times > 1)::INTEGER END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM declared_tests LEFT JOIN counted USING (table_name)
GROUP BY table_name, column_name, test_name
