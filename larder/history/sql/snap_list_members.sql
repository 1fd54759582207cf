-- uses: open_names, stg_list_members
FROM member_histories
UNION ALL BY NAME
SELECT DISTINCT kind, member_name, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS loaded_at, loaded_at AS valid_from
FROM stg_list_members ANTI JOIN open_names USING (kind, member_name)
