-- Ranked counts per owner over all their links, five dimensions.
WITH c AS (SELECT DISTINCT c.*, l.username FROM click_log c JOIN links l ON l.link_id = c.link_id
           WHERE l.username IS NOT NULL AND l.username <> ''),
dims AS (
  SELECT username, 'browser' AS dimension, browser AS value FROM c
  UNION ALL SELECT username, 'os', os FROM c
  UNION ALL SELECT username, 'device_type', device_type FROM c
  UNION ALL SELECT username, 'referrer', referrer FROM c
  UNION ALL SELECT username, 'country', country FROM c)
SELECT username, dimension, value, count(*)::BIGINT AS clicks,
       row_number() OVER (PARTITION BY username, dimension ORDER BY count(*) DESC, value)::INTEGER AS rank
FROM dims WHERE value IS NOT NULL GROUP BY username, dimension, value
