-- Clicks of each owner by source, campaign and medium, with subtotals.
WITH clicks AS (SELECT DISTINCT click_id, link_id, source, campaign, medium FROM click_log)
SELECT username, bit_count(grouping_id(source, campaign, medium))::INTEGER AS level, source, campaign, medium, count(*) AS clicks
FROM clicks JOIN links USING (link_id) WHERE username <> ''
GROUP BY GROUPING SETS ((username, source, campaign, medium), (username, source, campaign), (username, source), (username))
