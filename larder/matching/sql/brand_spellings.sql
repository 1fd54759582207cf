-- uses: accent_maps
WITH spelled AS (
    SELECT spelling, count(*) AS times,
           trim(regexp_replace(translate(lower(spelling), accented, plain), '[^a-z0-9[:space:]-]', '', 'g'), ' ') AS brand_name
    FROM (SELECT trim(unnest(string_split(brands, ',')), ' ') AS spelling FROM products_raw), accent_maps
    GROUP BY ALL
)
SELECT brand_name, first(spelling ORDER BY times DESC, spelling) AS display_name, max(times) AS display_mentions,
       sum(times)::BIGINT AS mentions, count(*) AS spellings
FROM spelled
WHERE brand_name <> ''
GROUP BY brand_name
