-- uses: cleaned_rows
WITH RECURSIVE held AS (SELECT DISTINCT id, code FROM cleaned_rows WHERE id <> ''),
links AS (SELECT a.id AS source, b.id AS target FROM held a JOIN held b USING (code) WHERE trim(code, '0') <> ''),
reached(id, other) AS (
    SELECT id, id FROM held
    UNION
    SELECT id, target FROM reached JOIN links ON source = other
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
