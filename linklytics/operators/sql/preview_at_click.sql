-- Clicks of each link by the latest page snapshot before them.
WITH sent AS (
  SELECT DISTINCT c.click_id, c.link_id, c.clicked_at, v.url
  FROM click_log c JOIN {{destination_history}} v ON v.link_id = c.link_id
   AND (valid_from IS NULL OR clicked_at >= valid_from) AND (valid_to IS NULL OR clicked_at < valid_to)),
seen AS (
  SELECT s.click_id, s.link_id, arg_max(p.page_id, (p.fetched_at, p.page_id)) AS page_id
  FROM sent s LEFT JOIN page_snapshots p ON p.url = s.url AND p.fetched_at <= s.clicked_at GROUP BY ALL),
counts AS (SELECT link_id, page_id, count(*) AS clicks FROM seen GROUP BY ALL)
SELECT link_id, c.page_id, fetched_at, title, images[1].url AS image_url, clicks
FROM counts c LEFT JOIN page_snapshots USING (page_id) LEFT JOIN (SELECT page_id, title, images FROM {{page_previews}}) v ON v.page_id = c.page_id
