-- The hundred most clicked links with competition ranks.
WITH n AS (SELECT l.link_id, l.username, count(DISTINCT c.click_id) AS clicks
           FROM links l JOIN click_log c ON c.link_id = l.link_id GROUP BY ALL)
SELECT link_id, username, clicks::BIGINT AS clicks, rank::INTEGER AS rank
FROM (SELECT *, rank() OVER (ORDER BY clicks DESC) AS rank FROM n) WHERE rank <= 100
