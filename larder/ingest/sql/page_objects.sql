-- The product objects of the good fetches.
-- uses: assessed_fetches
SELECT *
FROM (
    SELECT fetch_id, fetched_at, generate_subscripts(entries, 1)::INTEGER AS position, unnest(entries) AS product
    FROM (SELECT *, json_extract(CASE WHEN is_good THEN body END, '$.products[*]') AS entries FROM assessed_fetches)
)
WHERE json_type(product) = 'OBJECT'
