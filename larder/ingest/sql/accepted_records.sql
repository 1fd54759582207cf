-- uses: parsed_records
SELECT file_path, record_no, f[1] AS id, f[2] AS code, f[3] AS product_name, f[4] AS brands, f[5] AS countries,
       f[6] AS categories, f[7] AS ingredients_text, f[8] AS nutriscore_grade,
       try_cast(f[9] AS DOUBLE) AS energy_100g, try_cast(f[10] AS DOUBLE) AS sugars_100g, landed_at
FROM parsed_records
WHERE bad_column IS NULL
