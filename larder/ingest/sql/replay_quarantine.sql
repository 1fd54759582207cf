-- uses: parsed_records
WITH mended AS (
    SELECT *, list_transform([[f[9], 'kcal'], [f[10], 'g']], lambda field:
        CASE WHEN lower(trim(field[1], ' ')) NOT IN ('n/a', '-')
             THEN regexp_replace(regexp_replace(translate(trim(field[1], ' '), 'KCALG', 'kcalg'), field[2] || '$', ''),
                                 '(\d),(\d\d?)($|\D)', '\1.\2\3') END) AS amounts
    FROM parsed_records
    WHERE bad_column IS NOT NULL
)
SELECT file_path, record_no, f[1] AS id, f[2] AS code, f[3] AS product_name, f[4] AS brands, f[5] AS countries,
       f[6] AS categories, f[7] AS ingredients_text, f[8] AS nutriscore_grade,
       if(regexp_full_match(amounts[1], decimal_pattern), try_cast(amounts[1] AS DOUBLE), NULL) AS energy_100g,
       if(regexp_full_match(amounts[2], decimal_pattern), try_cast(amounts[2] AS DOUBLE), NULL) AS sugars_100g,
       if(list_count(amounts) = list_count([energy_100g, sugars_100g]), 'recovered', 'quarantined') AS outcome
FROM mended, decimal_number
