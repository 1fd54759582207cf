-- uses: parsed_records
SELECT file_path, record_no, f[1] AS id, bad_column, if(bad_column = 'energy_100g', f[9], f[10]) AS bad_value
FROM parsed_records
WHERE bad_column IS NOT NULL
