-- Every staged product beside each of its distinct members.
-- uses: stg_products, row_members
FROM stg_products JOIN row_members USING (load_seq)
