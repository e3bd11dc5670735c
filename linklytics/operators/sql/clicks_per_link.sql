-- Distinct clicks per catalog link, 0 for links never clicked.
SELECT l.link_id, count(DISTINCT c.click_id)::BIGINT AS clicks
FROM links l LEFT JOIN click_log c ON c.link_id = l.link_id
GROUP BY l.link_id
