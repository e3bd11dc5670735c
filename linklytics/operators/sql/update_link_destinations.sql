-- Owner-scoped updates applied in request order, with old and new URL.
WITH m AS (
  SELECT c.*, l.url AS original,
         coalesce(coalesce(l.username, '') <> '' AND c.username = l.username, false) AS matches
  FROM link_changes c LEFT JOIN links l ON l.link_id = c.link_id),
u AS (SELECT * FROM m WHERE action = 'update'),
hits AS (SELECT request_id, CASE WHEN row_number() OVER w = 1 THEN original ELSE lag(new_url) OVER w END AS old_url
         FROM u WHERE matches WINDOW w AS (PARTITION BY link_id ORDER BY requested_at, request_id))
SELECT u.request_id, u.link_id, CASE WHEN u.matches THEN 'updated' ELSE 'not_found' END AS status, h.old_url, u.new_url
FROM u LEFT JOIN hits h ON h.request_id = u.request_id
