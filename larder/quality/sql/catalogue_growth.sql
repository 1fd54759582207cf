-- uses: cleaned_rows
WITH seen AS (
    SELECT id, make_timestamp(epoch_us(loaded_at))::DATE AS day,
           day = min(day) OVER (PARTITION BY id) AND id NOT IN (SELECT id FROM product_history) AS is_new
    FROM cleaned_rows
    WHERE id <> ''
), days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS load_day FROM seen)
SELECT load_day, count(DISTINCT id) FILTER (day = load_day) AS seen_products,
       count(DISTINCT id) FILTER (day = load_day AND is_new) AS new_products,
       count(DISTINCT id) FILTER (day <= load_day AND is_new)
           + (SELECT count(DISTINCT id) FROM product_history WHERE id <> '') AS known_products,
       count(DISTINCT id) FILTER (load_day - day BETWEEN 0 AND 6) AS week_products
FROM days, seen
GROUP BY load_day
