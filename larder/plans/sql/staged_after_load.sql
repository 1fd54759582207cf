-- uses: accent_maps, raw_after_load
WITH uncleaned AS (FROM raw_after_load)
SELECT * EXCLUDE (raw, load_no, crawled_at, file_path)
FROM (
    -- include: cleaning_rules
)
WHERE product_name <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY load_no DESC, loaded_at DESC, file_path DESC, load_seq DESC)
