-- uses: product_members
WITH RECURSIVE votes AS (
    SELECT parent, child, count(*) AS products
    FROM (
        SELECT lag(member_name) OVER (PARTITION BY id ORDER BY first_place) AS parent, member_name AS child
        FROM product_members
        WHERE kind = 'category'
    )
    WHERE parent IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT v.parent, v.child
    FROM votes v LEFT JOIN votes back ON back.parent = v.child AND back.child = v.parent
    WHERE v.products >= 2 AND v.products > coalesce(back.products, 0)
), paths(category_name, ancestor_name, distance) USING KEY (category_name, ancestor_name) AS (
    SELECT child, parent, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.category_name, l.parent, p.distance + 1
    FROM paths p
    JOIN links l ON l.child = p.ancestor_name
    ANTI JOIN recurring.paths known ON known.category_name = p.category_name AND known.ancestor_name = l.parent
)
FROM paths WHERE category_name <> ancestor_name
