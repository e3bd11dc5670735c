-- Every value that reaches its link's largest count in a dimension; one NULL row where a link has no value at all.
WITH known AS (
  SELECT DISTINCT click_log.* FROM click_log SEMI JOIN links USING (link_id)),
counted AS (
  SELECT link_id, dimension, value, count(*) AS clicks
  FROM (SELECT link_id, device_type, browser, os FROM known)
  UNPIVOT INCLUDE NULLS (value FOR dimension IN (device_type, browser, os))
  GROUP BY ALL),
largest AS (
  SELECT link_id, dimension, max(clicks) FILTER (value IS NOT NULL) AS most FROM counted GROUP BY ALL)
SELECT link_id, dimension, value, coalesce(most, 0) AS clicks
FROM counted JOIN largest USING (link_id, dimension)
WHERE CASE WHEN most IS NULL THEN value IS NULL ELSE value IS NOT NULL AND clicks = most END
