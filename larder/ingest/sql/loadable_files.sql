SELECT * FROM landed_files WHERE contains(file_path, 'product_part_') AND ends_with(file_path, '.csv')
