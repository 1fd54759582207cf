-- The table versions after a snapshot of the table incoming at the run_time in the table run.
WITH kept AS (
    SELECT h.* EXCLUDE (valid_to),
           CASE WHEN h.valid_to IS NULL AND s.id IS NOT NULL
                     AND (h.code, h.product_name, h.ingredients_text, h.nutriscore_grade)
                         IS DISTINCT FROM (s.code, s.product_name, s.ingredients_text, s.nutriscore_grade)
                THEN (FROM run) ELSE h.valid_to END AS valid_to
    FROM versions h LEFT JOIN incoming s ON h.id = s.id
)
FROM kept
UNION ALL BY NAME
SELECT * EXCLUDE (load_seq), (FROM run) AS valid_from
FROM incoming
WHERE id NOT IN (SELECT id FROM kept WHERE valid_to IS NULL)
