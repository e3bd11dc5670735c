-- Owner-authorised deletes; only the first one for a link removes it.
WITH m AS (
  SELECT c.*, l.url AS original,
         coalesce(coalesce(l.username, '') <> '' AND c.username = l.username, false) AS matches
  FROM link_changes c LEFT JOIN links l ON l.link_id = c.link_id),
d AS (SELECT * FROM m WHERE action = 'delete'),
firsts AS (SELECT request_id FROM (SELECT request_id, row_number() OVER (PARTITION BY link_id ORDER BY requested_at, request_id) AS r
           FROM d WHERE matches) WHERE r = 1)
SELECT request_id, link_id, CASE WHEN request_id IN (SELECT request_id FROM firsts) THEN 'removed' ELSE 'not_found' END AS status FROM d
