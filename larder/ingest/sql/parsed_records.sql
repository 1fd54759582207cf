-- Every record with its fields in f, and the first amount that is no number.
-- uses: loadable_files, decimal_number
WITH files AS (
    SELECT file_path, landed_at,
           list_filter(regexp_extract_all(file_text || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1)[2:],
                       lambda line: line <> '') AS lines
    FROM loadable_files
), records AS (
    SELECT file_path, landed_at, generate_subscripts(lines, 1) AS record_no,
           list_transform(
               regexp_extract_all(unnest(lines) || ',', '((?:"[^"]*"|[^",])*),', 1),
               lambda field: nullif(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''), 'NULL')) AS f
    FROM files
)
SELECT records.*,
       CASE WHEN NOT regexp_full_match(f[9], decimal_pattern) THEN 'energy_100g'
            WHEN NOT regexp_full_match(f[10], decimal_pattern) THEN 'sugars_100g' END AS bad_column
FROM records, decimal_number
