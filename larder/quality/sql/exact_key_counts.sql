-- The true numbers that the heavy-key sketch estimates.
-- uses: row_members
SELECT key_type, key_value, count(*) AS true_rows
FROM (
    SELECT unnest(['id', 'code']) AS key_type, unnest([id, code]) AS key_value FROM cleaned_values
    UNION ALL
    SELECT kind, member_name FROM row_members WHERE kind = 'brand'
)
GROUP BY ALL
