-- uses: stg_products, listed_items
SELECT kind, id AS product_id, code AS product_code, member_name FROM stg_products JOIN listed_items USING (load_seq)
