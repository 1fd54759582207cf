-- uses: cleaned_rows
SELECT * EXCLUDE (crawled_at, load_seq), load_seq
FROM cleaned_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, load_seq DESC) = 1
