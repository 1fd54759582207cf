-- uses: snap_products
SELECT md5(id) AS product_sk, md5(id || '@' || epoch_us(valid_from)) AS product_version_sk, id AS product_id,
       code, product_name, ingredients_text, nutriscore_grade, valid_from, valid_to, valid_to IS NULL AS is_current
FROM snap_products
