-- The most clicks of each link within 60 seconds, and the click that completes the first such burst.
WITH clicks AS (SELECT DISTINCT click_id, link_id, clicked_at FROM click_log SEMI JOIN links USING (link_id)),
windows AS (
  SELECT link_id, clicked_at, count(*) OVER (
    PARTITION BY link_id ORDER BY epoch_us(clicked_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS inside
  FROM clicks)
SELECT link_id, max(inside) AS clicks, arg_min(clicked_at, (-inside, clicked_at)) AS burst_at FROM windows GROUP BY link_id
