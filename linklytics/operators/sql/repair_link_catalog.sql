-- The catalog with flags, deadlines, fallbacks and block lists taken from its side tables.
WITH blocks AS (
  SELECT link_id, list_sort(list_distinct(list(CASE WHEN len(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN t[2:-2] ELSE t END))) AS codes
  FROM (SELECT link_id, regexp_replace(country_code, '^\s+|\s+$', '', 'g') AS t FROM country_blocks) GROUP BY link_id),
deadlines AS (SELECT DISTINCT * FROM link_expirations)
SELECT l.link_id, seq, nullif(username, '') AS username, url, nullif(link_name, '') AS link_name, nullif(link_tag, '') AS link_tag,
       nullif(link_description, '') AS link_description, created_at, qr_code, coalesce(http_status, 308)::INTEGER AS http_status,
       nullif(password_hash, '') AS password_hash, coalesce(nullif(not_found_url, ''), nullif(expired_url, '')) AS not_found_url,
       nullif(android_deep_link, '') AS android_deep_link, nullif(play_store_link, '') AS play_store_link,
       nullif(ios_deep_link, '') AS ios_deep_link, nullif(mobile_url, '') AS mobile_url, nullif(desktop_url, '') AS desktop_url,
       CASE WHEN d.link_id IS NOT NULL THEN d.expires_at ELSE l.expires_at END AS expires_at, codes IS NOT NULL AS has_country_block,
       coalesce(mobile_url, '') <> '' OR coalesce(desktop_url, '') <> '' AS has_device_redirect, coalesce(codes, []) AS blocked_countries
FROM links l LEFT JOIN deadlines d ON d.link_id = l.link_id LEFT JOIN blocks b ON b.link_id = l.link_id
