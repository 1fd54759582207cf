-- uses: snapshot_backfill
SELECT r.load_seq, r.id, r.nutriscore_grade AS seen_grade, v.version_no, v.valid_from, v.nutriscore_grade AS known_grade,
       CASE WHEN v.id IS NOT NULL
            THEN (r.code, r.product_name, r.ingredients_text, r.nutriscore_grade)
                 IS DISTINCT FROM (v.code, v.product_name, v.ingredients_text, v.nutriscore_grade) END AS differs
FROM cleaned_rows r
LEFT JOIN snapshot_backfill v
       ON r.id = v.id AND v.valid_from <= r.crawled_at AND r.crawled_at < coalesce(v.valid_to, 'infinity')
