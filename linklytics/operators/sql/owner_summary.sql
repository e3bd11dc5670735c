-- Per owner: total clicks and the single top browser, platform and device.
WITH owned AS (SELECT link_id, username FROM links WHERE username IS NOT NULL AND username <> ''),
c AS (SELECT DISTINCT c.*, o.username FROM click_log c JOIN owned o ON o.link_id = c.link_id),
tb AS (SELECT username, arg_min(browser, (-n, browser)) AS v FROM (SELECT username, browser, count(*) n FROM c WHERE browser IS NOT NULL GROUP BY ALL) GROUP BY username),
tos AS (SELECT username, arg_min(os, (-n, os)) AS v FROM (SELECT username, os, count(*) n FROM c WHERE os IS NOT NULL GROUP BY ALL) GROUP BY username),
td AS (SELECT username, arg_min(device_type, (-n, device_type)) AS v FROM (SELECT username, device_type, count(*) n FROM c WHERE device_type IS NOT NULL GROUP BY ALL) GROUP BY username)
SELECT u.username, (SELECT count(*) FROM c WHERE c.username = u.username)::BIGINT AS total_clicks,
       tb.v AS top_browser, tos.v AS top_os, td.v AS top_device
FROM (SELECT DISTINCT username FROM owned) u
LEFT JOIN tb ON tb.username = u.username LEFT JOIN tos ON tos.username = u.username LEFT JOIN td ON td.username = u.username
