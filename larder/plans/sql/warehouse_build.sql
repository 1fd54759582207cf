-- uses: built_tables
SELECT layer, table_name, count(*) AS row_count FROM built_tables GROUP BY ALL
