SELECT id, version_id, code, product_name, ingredients_text, nutriscore_grade, valid_from, valid_to
FROM product_history
WHERE valid_from <= TIMESTAMPTZ '2025-07-01 02:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2025-07-01 02:00:00+00')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, version_id DESC) = 1
