-- One row per key, reference, required-column or length violation.
SELECT DISTINCT * FROM (
  SELECT 'links' AS table_name, 'link_id' AS column_name, 'duplicate_key' AS rule, link_id AS row_key FROM links WHERE link_id IN (SELECT link_id FROM links GROUP BY link_id HAVING count(*) > 1)
  UNION ALL SELECT 'links', 'seq', 'duplicate_key', link_id FROM links WHERE seq IN (SELECT seq FROM links GROUP BY seq HAVING count(*) > 1)
  UNION ALL SELECT 'click_log', 'click_id', 'duplicate_key', CAST(click_id AS VARCHAR) FROM click_log WHERE click_id IN (SELECT click_id FROM click_log GROUP BY click_id HAVING count(*) > 1)
  UNION ALL SELECT 'link_expirations', 'link_id', 'duplicate_key', link_id FROM link_expirations WHERE link_id IN (SELECT link_id FROM link_expirations GROUP BY link_id HAVING count(*) > 1)
  UNION ALL SELECT 'click_log', 'link_id', 'orphan', CAST(click_id AS VARCHAR) FROM click_log c WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.link_id = c.link_id)
  UNION ALL SELECT 'link_expirations', 'link_id', 'orphan', link_id FROM link_expirations e WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.link_id = e.link_id)
  UNION ALL SELECT 'country_blocks', 'link_id', 'orphan', link_id FROM country_blocks b WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.link_id = b.link_id)
  UNION ALL SELECT 'links', 'link_id', 'null_required', link_id FROM links WHERE link_id IS NULL
  UNION ALL SELECT 'links', 'seq', 'null_required', link_id FROM links WHERE seq IS NULL
  UNION ALL SELECT 'click_log', 'link_id', 'null_required', CAST(click_id AS VARCHAR) FROM click_log WHERE link_id IS NULL
  UNION ALL SELECT 'click_log', 'clicked_at', 'null_required', CAST(click_id AS VARCHAR) FROM click_log WHERE clicked_at IS NULL
  UNION ALL SELECT 'links', 'link_id', 'too_long', link_id FROM links WHERE length(link_id) > 62
  UNION ALL SELECT 'links', 'url', 'too_long', link_id FROM links WHERE length(url) > 2083
  UNION ALL SELECT 'links', 'username', 'too_long', link_id FROM links WHERE length(username) > 20
  UNION ALL SELECT 'links', 'link_tag', 'too_long', link_id FROM links WHERE length(link_tag) > 20
  UNION ALL SELECT 'click_log', 'campaign', 'too_long', CAST(click_id AS VARCHAR) FROM click_log WHERE length(campaign) > 200
  UNION ALL SELECT 'click_log', 'source', 'too_long', CAST(click_id AS VARCHAR) FROM click_log WHERE length(source) > 200
  UNION ALL SELECT 'click_log', 'medium', 'too_long', CAST(click_id AS VARCHAR) FROM click_log WHERE length(medium) > 200
  UNION ALL SELECT 'click_log', 'os', 'too_long', CAST(click_id AS VARCHAR) FROM click_log WHERE length(os) > 20
  UNION ALL SELECT 'click_log', 'browser', 'too_long', CAST(click_id AS VARCHAR) FROM click_log WHERE length(browser) > 20
  UNION ALL SELECT 'click_log', 'device_type', 'too_long', CAST(click_id AS VARCHAR) FROM click_log WHERE length(device_type) > 20)
