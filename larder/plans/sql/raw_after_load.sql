-- uses: accepted_records
SELECT 0 AS load_no, * FROM products_raw
UNION ALL BY NAME
SELECT 1 AS load_no, * RENAME (landed_at AS loaded_at, record_no AS load_seq) FROM accepted_records
