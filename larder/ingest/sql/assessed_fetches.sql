-- Each fetch once, and whether its page arrived.
SELECT DISTINCT *,
       coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_good
FROM api_pages
