-- Stored clicks, or rebuilt ones for links and days of which more can be rebuilt than were stored.
WITH every AS (
  SELECT 'rebuilt' AS origin, * FROM {{build_click_log}}
  UNION ALL BY NAME SELECT 'stored' AS origin, * FROM {{backfill_click_countries}}
  UNION ALL BY NAME SELECT DISTINCT 'archived' AS origin, click_id, link_id, clicked_at, referrer FROM archived_clicks),
counted AS (
  SELECT *, count(*) FILTER (origin = 'rebuilt') OVER same_day > count(*) FILTER (origin <> 'rebuilt') OVER same_day AS lost
  FROM every WINDOW same_day AS (PARTITION BY link_id, CAST(timezone('UTC', clicked_at) AS DATE)))
SELECT * EXCLUDE (lost) FROM counted WHERE lost = (origin = 'rebuilt')
