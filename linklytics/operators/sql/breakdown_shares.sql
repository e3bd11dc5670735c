-- Breakdown rows with their share of the list, rounded half up exactly.
WITH c AS (SELECT DISTINCT * FROM click_log WHERE link_id IN (SELECT link_id FROM links)),
dims AS (
  SELECT link_id, 'browser' AS dimension, browser AS value FROM c
  UNION ALL SELECT link_id, 'os', os FROM c
  UNION ALL SELECT link_id, 'device_type', device_type FROM c
  UNION ALL SELECT link_id, 'referrer', referrer FROM c
  UNION ALL SELECT link_id, 'country', country FROM c),
b AS (SELECT link_id, dimension, value, count(*) AS clicks,
             row_number() OVER (PARTITION BY link_id, dimension ORDER BY count(*) DESC, value) AS rank
      FROM dims WHERE value IS NOT NULL GROUP BY link_id, dimension, value)
SELECT link_id, dimension, value, clicks::BIGINT AS clicks, rank::INTEGER AS rank,
       ((20000 * clicks + sum(clicks) OVER w) // (2 * sum(clicks) OVER w)) / 100.0 AS share
FROM b WINDOW w AS (PARTITION BY link_id, dimension)
