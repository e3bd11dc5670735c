-- Distinct clicks per catalog link and UTC day.
SELECT link_id, CAST(clicked_at AT TIME ZONE 'UTC' AS DATE) AS click_date, count(DISTINCT click_id)::BIGINT AS clicks
FROM click_log WHERE link_id IN (SELECT link_id FROM links) GROUP BY ALL
