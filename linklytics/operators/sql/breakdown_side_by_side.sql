-- The five ranked lists aligned on rank, NULL where a list is shorter.
WITH c AS (SELECT DISTINCT * FROM click_log WHERE link_id IN (SELECT link_id FROM links)),
dims AS (
  SELECT link_id, 'browser' AS dimension, browser AS value FROM c
  UNION ALL SELECT link_id, 'os', os FROM c
  UNION ALL SELECT link_id, 'device_type', device_type FROM c
  UNION ALL SELECT link_id, 'referrer', referrer FROM c
  UNION ALL SELECT link_id, 'country', country FROM c),
b AS (SELECT link_id, dimension, value, count(*) AS clicks,
             row_number() OVER (PARTITION BY link_id, dimension ORDER BY count(*) DESC, value) AS rank
      FROM dims WHERE value IS NOT NULL GROUP BY link_id, dimension, value),
ranks AS (SELECT DISTINCT link_id, rank FROM b)
SELECT r.link_id, r.rank::INTEGER AS rank,
       b1.value AS browser, b1.clicks::BIGINT AS browser_clicks,
       b2.value AS os, b2.clicks::BIGINT AS os_clicks,
       b3.value AS device_type, b3.clicks::BIGINT AS device_type_clicks,
       b4.value AS referrer, b4.clicks::BIGINT AS referrer_clicks,
       b5.value AS country, b5.clicks::BIGINT AS country_clicks
FROM ranks r
LEFT JOIN b b1 ON b1.link_id = r.link_id AND b1.rank = r.rank AND b1.dimension = 'browser'
LEFT JOIN b b2 ON b2.link_id = r.link_id AND b2.rank = r.rank AND b2.dimension = 'os'
LEFT JOIN b b3 ON b3.link_id = r.link_id AND b3.rank = r.rank AND b3.dimension = 'device_type'
LEFT JOIN b b4 ON b4.link_id = r.link_id AND b4.rank = r.rank AND b4.dimension = 'referrer'
LEFT JOIN b b5 ON b5.link_id = r.link_id AND b5.rank = r.rank AND b5.dimension = 'country'
