SELECT file_path, strlen(file_text) AS size_bytes, md5(file_text) AS checksum, landed_at,
       contains(file_path, 'product_part_') AND ends_with(file_path, '.csv') AS is_loadable,
       nullif(first_value(file_path) OVER (PARTITION BY file_text ORDER BY landed_at, file_path), file_path) AS copy_of
FROM landed_files
