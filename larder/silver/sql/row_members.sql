-- The distinct members of every raw row, with the first and last place of each.
-- uses: listed_items
SELECT load_seq, kind, member_name, min(place) AS first_place, max(place) AS last_place FROM listed_items GROUP BY ALL
