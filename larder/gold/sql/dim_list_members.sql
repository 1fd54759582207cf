-- uses: snap_list_members
SELECT kind, md5(member_name) AS member_sk, member_name, valid_from, valid_to, valid_to IS NULL AS is_current
FROM snap_list_members
