-- uses: cleaned_rows, row_members, open_names
SELECT kind, member_name, min(loaded_at) AS first_seen, first(id ORDER BY loaded_at, load_seq) AS first_product_id,
       count(*) AS row_count
FROM cleaned_rows JOIN row_members USING (load_seq) ANTI JOIN open_names USING (kind, member_name)
GROUP BY kind, member_name
