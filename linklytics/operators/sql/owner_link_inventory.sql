-- Per owner, links with each feature; NULL and '' owners form one group.
SELECT nullif(username, '') AS username, count(*)::BIGINT AS links,
  count(*) FILTER (WHERE coalesce(password_hash, '') <> '')::BIGINT AS protected,
  count(*) FILTER (WHERE expires_at IS NOT NULL OR link_id IN (SELECT link_id FROM link_expirations))::BIGINT AS expiring,
  count(*) FILTER (WHERE link_id IN (SELECT link_id FROM country_blocks))::BIGINT AS blocking,
  count(*) FILTER (WHERE coalesce(android_deep_link, '') <> '' OR coalesce(play_store_link, '') <> ''
                   OR coalesce(ios_deep_link, '') <> '' OR coalesce(mobile_url, '') <> ''
                   OR coalesce(desktop_url, '') <> '')::BIGINT AS device_routed,
  count(*) FILTER (WHERE qr_code)::BIGINT AS with_qr
FROM links GROUP BY ALL
