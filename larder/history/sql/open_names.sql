-- The members and, under the kind 'product', the ids that have an open row in the stored histories.
-- uses: member_histories
SELECT kind, member_name FROM member_histories WHERE valid_to IS NULL
UNION
SELECT 'product', id FROM product_history WHERE valid_to IS NULL
