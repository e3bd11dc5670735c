-- Ranked counts per link for five dimensions; NULL dropped, '' kept.
WITH c AS (SELECT DISTINCT * FROM click_log WHERE link_id IN (SELECT link_id FROM links)),
dims AS (
  SELECT link_id, 'browser' AS dimension, browser AS value FROM c
  UNION ALL SELECT link_id, 'os', os FROM c
  UNION ALL SELECT link_id, 'device_type', device_type FROM c
  UNION ALL SELECT link_id, 'referrer', referrer FROM c
  UNION ALL SELECT link_id, 'country', country FROM c)
SELECT link_id, dimension, value, count(*)::BIGINT AS clicks,
       row_number() OVER (PARTITION BY link_id, dimension ORDER BY count(*) DESC, value)::INTEGER AS rank
FROM dims WHERE value IS NOT NULL GROUP BY link_id, dimension, value
