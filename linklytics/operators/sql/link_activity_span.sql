-- First and last click, active UTC days and clicks of every clicked link.
SELECT link_id, min(clicked_at) AS first_click_at, max(clicked_at) AS last_click_at,
       count(DISTINCT CAST(clicked_at AT TIME ZONE 'UTC' AS DATE))::BIGINT AS active_days,
       count(DISTINCT click_id)::BIGINT AS clicks
FROM click_log WHERE link_id IN (SELECT link_id FROM links) GROUP BY link_id
