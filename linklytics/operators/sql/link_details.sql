-- Detail card of each owned link, creation time as UTC text cut to seconds.
SELECT username, link_id, url, qr_code, link_name, link_tag, link_description,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS created
FROM links WHERE username IS NOT NULL AND username <> ''
