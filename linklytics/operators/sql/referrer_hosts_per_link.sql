-- Clicks per link and referring host, most first.
WITH clicks AS (
  SELECT DISTINCT click_id, link_id, referrer, 'current' AS log FROM click_log
  UNION ALL SELECT DISTINCT click_id, link_id, referrer, 'archive' FROM archived_clicks),
bare AS (
  SELECT link_id, regexp_replace(regexp_replace(referrer, '^\s+|\s+$', '', 'g'), '^([^/?#]+:)?//', '') AS address
  FROM clicks SEMI JOIN links USING (link_id) WHERE referrer IS NOT NULL),
hosts AS (
  SELECT link_id, lower(regexp_replace(list_last(string_split(regexp_extract(address, '^[^/?#]*'), '@')), ':[0-9]+$', '')) AS host
  FROM bare)
SELECT link_id, host, count(*) AS clicks,
       row_number() OVER (PARTITION BY link_id ORDER BY count(*) DESC, host)::INTEGER AS rank
FROM hosts GROUP BY link_id, host
