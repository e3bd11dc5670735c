-- The catalog after replaying all change requests in order.
WITH m AS (
  SELECT c.*, l.url AS original,
         coalesce(coalesce(l.username, '') <> '' AND c.username = l.username, false) AS matches
  FROM link_changes c LEFT JOIN links l ON l.link_id = c.link_id),
gone AS (SELECT DISTINCT link_id FROM m WHERE matches AND action = 'delete'),
last AS (SELECT link_id, new_url AS u FROM (
  SELECT link_id, new_url, row_number() OVER (PARTITION BY link_id ORDER BY requested_at DESC, request_id DESC) AS r
  FROM m WHERE matches AND action = 'update') WHERE r = 1),
links_after AS (
  SELECT l.link_id, l.seq, l.username, CASE WHEN last.link_id IS NOT NULL THEN last.u ELSE l.url END AS url, l.link_name, l.link_tag, l.link_description, l.created_at, l.qr_code, l.http_status, l.password_hash, l.not_found_url, l.android_deep_link, l.play_store_link, l.ios_deep_link, l.mobile_url, l.desktop_url, l.expires_at, l.has_country_block, l.has_device_redirect
  FROM links l LEFT JOIN last ON last.link_id = l.link_id WHERE l.link_id NOT IN (SELECT link_id FROM gone))
SELECT * FROM links_after
