-- uses: stg_products
SELECT id AS product_id, code,
       CASE WHEN code = '' THEN 'missing'
            WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'not_numeric'
            WHEN trim(code, '0') = '' THEN 'placeholder'
            WHEN length(code) NOT IN (8, 12, 13, 14) THEN 'wrong_length'
            WHEN list_sum(list_transform(string_split(reverse(code), ''),
                                         lambda digit, place: try_cast(digit AS INTEGER) * (3 - place % 2 * 2))) % 10 > 0
                THEN 'wrong_check_digit'
            ELSE 'valid' END AS status,
       if(status = 'valid', lpad(code, 14, '0'), NULL) AS gtin
FROM stg_products
