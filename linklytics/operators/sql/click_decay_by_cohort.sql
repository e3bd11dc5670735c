-- Clicks by whole weeks of link age, per month in which the links were made.
WITH clicks AS (
  SELECT DISTINCT click_id, link_id, clicked_at, 'current' AS log FROM click_log
  UNION ALL SELECT DISTINCT click_id, link_id, clicked_at, 'archive' FROM archived_clicks),
dated AS (SELECT link_id, created_at, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS cohort FROM links)
SELECT cohort, floor((epoch_us(clicked_at) - epoch_us(created_at)) / 604800000000)::INTEGER AS age_weeks,
       (SELECT count(*) FROM dated d WHERE d.cohort = dated.cohort) AS links,
       count(DISTINCT link_id) AS active_links, count(*) AS clicks
FROM clicks JOIN dated USING (link_id) GROUP BY cohort, age_weeks
