-- Links and distinct clicks per owner and link tag.
SELECT l.username, l.link_tag, count(DISTINCT l.link_id)::BIGINT AS links, count(DISTINCT c.click_id)::BIGINT AS clicks
FROM links l LEFT JOIN click_log c ON c.link_id = l.link_id
WHERE l.username IS NOT NULL AND l.username <> ''
GROUP BY l.username, l.link_tag
