-- Each destination a link has had, with the clicks between its start and its end.
WITH matched AS (
  SELECT c.* FROM link_changes c JOIN links l ON l.link_id = c.link_id AND l.username = c.username AND l.username <> ''),
counted AS (
  SELECT *, count(*) FILTER (action = 'delete') OVER earlier AS deletes_before, row_number() OVER (PARTITION BY link_id ORDER BY requested_at, request_id) AS step
  FROM matched WINDOW earlier AS (PARTITION BY link_id ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
steps AS (SELECT * FROM counted WHERE deletes_before = 0),
versions AS (
  SELECT link_id, 1 AS version, url, NULL::TIMESTAMPTZ AS valid_from FROM links
  UNION ALL SELECT link_id, step + 1, new_url, requested_at FROM steps WHERE action = 'update'),
periods AS (
  SELECT v.link_id, version, url, valid_from, requested_at AS valid_to
  FROM versions v LEFT JOIN steps s ON s.link_id = v.link_id AND s.step = v.version),
clicks AS (SELECT DISTINCT click_id, link_id, clicked_at FROM click_log)
SELECT p.link_id, version::INTEGER AS version, url, valid_from, valid_to, count(click_id) AS clicks
FROM periods p LEFT JOIN clicks c ON c.link_id = p.link_id
  AND (valid_from IS NULL OR clicked_at >= valid_from) AND (valid_to IS NULL OR clicked_at < valid_to)
GROUP BY ALL
