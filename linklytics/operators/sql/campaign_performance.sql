-- Clicks and distinct links per owner and logged campaign tags.
SELECT nullif(l.username, '') AS username, coalesce(c.campaign, '') AS campaign,
       coalesce(c.source, '') AS source, coalesce(c.medium, '') AS medium,
       count(DISTINCT c.click_id)::BIGINT AS clicks, count(DISTINCT c.link_id)::BIGINT AS links
FROM click_log c JOIN links l ON l.link_id = c.link_id GROUP BY ALL
