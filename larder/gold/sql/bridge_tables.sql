-- uses: stg_list_members
SELECT DISTINCT kind, product_id, member_name FROM stg_list_members
