-- The click log with rows stored twice collapsed.
SELECT DISTINCT click_id, link_id, clicked_at, campaign, source, medium, os, browser, device_type, referrer, ip, country
FROM click_log
