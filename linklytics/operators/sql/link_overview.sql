-- Owned links with their clicks, place in the owner's list, and each combination of most frequent values.
WITH known AS (
  SELECT DISTINCT click_log.* FROM click_log SEMI JOIN links USING (link_id)),
counted AS (
  SELECT link_id, dimension, value, count(*) AS clicks
  FROM (SELECT link_id, device_type, browser, os FROM known)
  UNPIVOT INCLUDE NULLS (value FOR dimension IN (device_type, browser, os))
  GROUP BY ALL),
lists AS (
  SELECT link_id, dimension, map_from_entries(list((value, clicks)) FILTER (value IS NOT NULL)) AS by_value
  FROM counted GROUP BY ALL),
tops AS (
  SELECT link_id, dimension,
         list_filter(map_keys(by_value), lambda v: by_value[v] = list_max(map_values(by_value))) AS names
  FROM lists),
cards AS (
  SELECT username, link_id, link_tag, link_name, url, created_at,
         (SELECT count(*) FROM known WHERE known.link_id = links.link_id) AS total_clicks
  FROM links WHERE username <> ''),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY total_clicks DESC, created_at DESC, link_id)::INTEGER AS position
  FROM cards),
named AS (
  SELECT link_id, dimension, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS name FROM tops)
SELECT username, link_id, link_tag, link_name, url, b.name AS top_browser, o.name AS top_os, d.name AS top_device,
       total_clicks, created_at, position
FROM placed
LEFT JOIN (SELECT * FROM named WHERE dimension = 'browser') b USING (link_id)
LEFT JOIN (SELECT * FROM named WHERE dimension = 'os') o USING (link_id)
LEFT JOIN (SELECT * FROM named WHERE dimension = 'device_type') d USING (link_id)
