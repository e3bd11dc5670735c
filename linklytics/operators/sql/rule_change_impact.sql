-- Requests that resolve differently once pending link changes are applied.
WITH m AS (
  SELECT c.*, l.url AS original,
         coalesce(coalesce(l.username, '') <> '' AND c.username = l.username, false) AS matches
  FROM link_changes c LEFT JOIN links l ON l.link_id = c.link_id),
gone AS (SELECT DISTINCT link_id FROM m WHERE matches AND action = 'delete'),
last AS (SELECT link_id, new_url AS u FROM (
  SELECT link_id, new_url, row_number() OVER (PARTITION BY link_id ORDER BY requested_at DESC, request_id DESC) AS r
  FROM m WHERE matches AND action = 'update') WHERE r = 1),
links_after AS (
  SELECT l.link_id, l.seq, l.username, CASE WHEN last.link_id IS NOT NULL THEN last.u ELSE l.url END AS url, l.link_name, l.link_tag, l.link_description, l.created_at, l.qr_code, l.http_status, l.password_hash, l.not_found_url, l.android_deep_link, l.play_store_link, l.ios_deep_link, l.mobile_url, l.desktop_url, l.expires_at, l.has_country_block, l.has_device_redirect
  FROM links l LEFT JOIN last ON last.link_id = l.link_id WHERE l.link_id NOT IN (SELECT link_id FROM gone)),
req AS (SELECT DISTINCT * FROM redirect_requests),
codes AS (
  SELECT request_id, requested_at, code AS link_code FROM (
    SELECT request_id, requested_at,
      split_part(CASE WHEN starts_with(p, '/') THEN p[2:] ELSE p END, '/', 1) AS code
    FROM (SELECT request_id, requested_at, regexp_extract(path, '^[^?#]*') AS p FROM req))
  WHERE code <> '' AND code NOT IN ('login-user', 'signup-user', 'auth', 'logout', 'favicon.ico', 'links', 'link-auth', 'index.html')),
cand AS (
  SELECT request_id,
    regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g') AS c1,
    CASE WHEN starts_with(remote_addr, '[') THEN regexp_extract(remote_addr, '^\[([^\]]*)\]', 1)
         WHEN contains(remote_addr, ':') THEN split_part(remote_addr, ':', 1) ELSE remote_addr END AS c2,
    regexp_replace(x_real_ip, '^\s+|\s+$', '', 'g') AS c3
  FROM req),
ips AS (
  SELECT request_id,
    CASE WHEN coalesce((
    (regexp_full_match(c1, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
     AND list_bool_and(list_transform(string_split(c1, '.'), lambda p: TRY_CAST(p AS INTEGER) <= 255)))
    OR (NOT contains(c1, '::') AND len(string_split(c1, ':')) = 8
        AND list_bool_and(list_transform(string_split(c1, ':'), lambda p: regexp_full_match(p, '[0-9a-fA-F]{1,4}'))))
    OR (contains(c1, '::') AND NOT contains(c1, ':::') AND len(c1) - len(replace(c1, '::', '')) = 2
        AND list_bool_and(list_transform(list_filter(string_split(replace(c1, '::', '|'), '|'), lambda s: s <> ''),
              lambda s: list_bool_and(list_transform(string_split(s, ':'), lambda p: regexp_full_match(p, '[0-9a-fA-F]{1,4}')))))
        AND len(list_filter(string_split(replace(replace(c1, '::', '|'), '|', ':'), ':'), lambda p: p <> '')) <= 7)), false) THEN c1 WHEN coalesce((
    (regexp_full_match(c2, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
     AND list_bool_and(list_transform(string_split(c2, '.'), lambda p: TRY_CAST(p AS INTEGER) <= 255)))
    OR (NOT contains(c2, '::') AND len(string_split(c2, ':')) = 8
        AND list_bool_and(list_transform(string_split(c2, ':'), lambda p: regexp_full_match(p, '[0-9a-fA-F]{1,4}'))))
    OR (contains(c2, '::') AND NOT contains(c2, ':::') AND len(c2) - len(replace(c2, '::', '')) = 2
        AND list_bool_and(list_transform(list_filter(string_split(replace(c2, '::', '|'), '|'), lambda s: s <> ''),
              lambda s: list_bool_and(list_transform(string_split(s, ':'), lambda p: regexp_full_match(p, '[0-9a-fA-F]{1,4}')))))
        AND len(list_filter(string_split(replace(replace(c2, '::', '|'), '|', ':'), ':'), lambda p: p <> '')) <= 7)), false) THEN c2
         WHEN coalesce((
    (regexp_full_match(c3, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
     AND list_bool_and(list_transform(string_split(c3, '.'), lambda p: TRY_CAST(p AS INTEGER) <= 255)))
    OR (NOT contains(c3, '::') AND len(string_split(c3, ':')) = 8
        AND list_bool_and(list_transform(string_split(c3, ':'), lambda p: regexp_full_match(p, '[0-9a-fA-F]{1,4}'))))
    OR (contains(c3, '::') AND NOT contains(c3, ':::') AND len(c3) - len(replace(c3, '::', '')) = 2
        AND list_bool_and(list_transform(list_filter(string_split(replace(c3, '::', '|'), '|'), lambda s: s <> ''),
              lambda s: list_bool_and(list_transform(string_split(s, ':'), lambda p: regexp_full_match(p, '[0-9a-fA-F]{1,4}')))))
        AND len(list_filter(string_split(replace(replace(c3, '::', '|'), '|', ':'), ':'), lambda p: p <> '')) <= 7)), false) THEN c3 END AS client_ip
  FROM cand),
ranges AS (
  SELECT country_code,
    list_reduce(list_transform(string_split(ip_start, '.'), lambda p: TRY_CAST(p AS BIGINT)), lambda a, b: a * 256 + b) AS lo,
    list_reduce(list_transform(string_split(ip_end, '.'), lambda p: TRY_CAST(p AS BIGINT)), lambda a, b: a * 256 + b) AS hi
  FROM geo_ranges),
geo AS (
  SELECT i.request_id, i.client_ip, g.country_code, n.country_name
  FROM ips i
  LEFT JOIN ranges g ON regexp_full_match(i.client_ip, '[0-9.]+')
       AND list_reduce(list_transform(string_split(i.client_ip, '.'), lambda p: TRY_CAST(p AS BIGINT)), lambda a, b: a * 256 + b)
           BETWEEN g.lo AND g.hi
  LEFT JOIN country_names n ON n.country_code = g.country_code),
blocks AS (
  SELECT DISTINCT link_id,
    CASE WHEN len(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN t[2:-2] ELSE t END AS code
  FROM (SELECT link_id, regexp_replace(country_code, '^\s+|\s+$', '', 'g') AS t FROM country_blocks)),
look_b AS (
  SELECT c.request_id, c.requested_at, c.link_code, l.link_id IS NOT NULL AS found,
    nullif(l.username, '') AS username, l.url, coalesce(l.http_status, 308) AS http_status,
    CASE WHEN e.link_id IS NOT NULL THEN e.expires_at ELSE l.expires_at END AS expires_at,
    CASE WHEN coalesce(l.not_found_url, '') <> '' THEN l.not_found_url
         WHEN coalesce(e.expired_url, '') <> '' THEN e.expired_url END AS fallback_url,
    coalesce(l.password_hash, '') <> '' AS protected,
    l.android_deep_link, l.play_store_link, l.ios_deep_link, l.mobile_url, l.desktop_url,
    r.password_ok, r.referrer, lower(r.user_agent) AS ua
  FROM codes c JOIN req r ON r.request_id = c.request_id
  LEFT JOIN links l ON l.link_id = c.link_code
  LEFT JOIN link_expirations e ON e.link_id = l.link_id),
rules_b AS (
  SELECT k.*, g.client_ip, g.country_code, g.country_name,
    k.found AND k.expires_at IS NOT NULL AND k.requested_at > k.expires_at AS expired,
    EXISTS (SELECT 1 FROM blocks b WHERE b.link_id = k.link_code) AS has_block_list,
    EXISTS (SELECT 1 FROM blocks b WHERE b.link_id = k.link_code AND (g.country_code IS NULL OR b.code = g.country_code)) AS blocked,
    CASE WHEN NOT k.protected THEN 'open' WHEN k.password_ok IS NULL THEN 'challenge'
         WHEN k.password_ok THEN 'passed' ELSE 'rejected' END AS gate,
  CASE WHEN coalesce(contains(ua, 'android'), false) THEN 'android'
       WHEN coalesce(contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'ipod'), false) THEN 'ios'
       ELSE 'unknown' END AS mobile_type,
  coalesce(contains(ua, 'android') OR contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'ipod')
           OR contains(ua, 'mobile') OR contains(ua, 'opera mini'), false) AS is_mobile
  FROM look_b k JOIN geo g ON g.request_id = k.request_id),
routed_b AS (
  SELECT *,
    CASE WHEN mobile_type = 'android' AND coalesce(android_deep_link, '') <> '' THEN 'android_deep_link'
         WHEN mobile_type = 'android' AND coalesce(play_store_link, '') <> '' THEN 'play_store_link'
         WHEN mobile_type = 'ios' AND coalesce(ios_deep_link, '') <> '' THEN 'ios_deep_link'
         WHEN is_mobile AND coalesce(mobile_url, '') <> '' THEN 'mobile_url'
         WHEN coalesce(desktop_url, '') <> '' THEN 'desktop_url' ELSE 'url' END AS target_kind
  FROM rules_b),
resolved_b AS (
  SELECT *,
    CASE target_kind WHEN 'android_deep_link' THEN android_deep_link WHEN 'play_store_link' THEN play_store_link
         WHEN 'ios_deep_link' THEN ios_deep_link WHEN 'mobile_url' THEN mobile_url
         WHEN 'desktop_url' THEN desktop_url ELSE url END AS route_url,
    CASE WHEN NOT found THEN 'not_found' WHEN blocked THEN 'blocked'
         WHEN gate = 'challenge' THEN 'password_required' WHEN gate = 'rejected' THEN 'password_rejected'
         WHEN expired AND fallback_url IS NULL THEN 'expired' WHEN expired THEN 'fallback'
         ELSE 'redirected' END AS outcome
  FROM routed_b),
final_b AS (
  SELECT *,
    CASE outcome WHEN 'not_found' THEN 'https://home.example/' WHEN 'fallback' THEN fallback_url
                 WHEN 'redirected' THEN route_url END AS target_url,
    CAST(CASE WHEN outcome = 'not_found' THEN 302 WHEN outcome IN ('fallback', 'redirected') THEN http_status END AS INTEGER) AS final_status,
    outcome IN ('fallback', 'redirected') AND username IS NOT NULL AS log_click
  FROM resolved_b),
look_a AS (
  SELECT c.request_id, c.requested_at, c.link_code, l.link_id IS NOT NULL AS found,
    nullif(l.username, '') AS username, l.url, coalesce(l.http_status, 308) AS http_status,
    CASE WHEN e.link_id IS NOT NULL THEN e.expires_at ELSE l.expires_at END AS expires_at,
    CASE WHEN coalesce(l.not_found_url, '') <> '' THEN l.not_found_url
         WHEN coalesce(e.expired_url, '') <> '' THEN e.expired_url END AS fallback_url,
    coalesce(l.password_hash, '') <> '' AS protected,
    l.android_deep_link, l.play_store_link, l.ios_deep_link, l.mobile_url, l.desktop_url,
    r.password_ok, r.referrer, lower(r.user_agent) AS ua
  FROM codes c JOIN req r ON r.request_id = c.request_id
  LEFT JOIN links_after l ON l.link_id = c.link_code
  LEFT JOIN link_expirations e ON e.link_id = l.link_id),
rules_a AS (
  SELECT k.*, g.client_ip, g.country_code, g.country_name,
    k.found AND k.expires_at IS NOT NULL AND k.requested_at > k.expires_at AS expired,
    EXISTS (SELECT 1 FROM blocks b WHERE b.link_id = k.link_code) AS has_block_list,
    EXISTS (SELECT 1 FROM blocks b WHERE b.link_id = k.link_code AND (g.country_code IS NULL OR b.code = g.country_code)) AS blocked,
    CASE WHEN NOT k.protected THEN 'open' WHEN k.password_ok IS NULL THEN 'challenge'
         WHEN k.password_ok THEN 'passed' ELSE 'rejected' END AS gate,
  CASE WHEN coalesce(contains(ua, 'android'), false) THEN 'android'
       WHEN coalesce(contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'ipod'), false) THEN 'ios'
       ELSE 'unknown' END AS mobile_type,
  coalesce(contains(ua, 'android') OR contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'ipod')
           OR contains(ua, 'mobile') OR contains(ua, 'opera mini'), false) AS is_mobile
  FROM look_a k JOIN geo g ON g.request_id = k.request_id),
routed_a AS (
  SELECT *,
    CASE WHEN mobile_type = 'android' AND coalesce(android_deep_link, '') <> '' THEN 'android_deep_link'
         WHEN mobile_type = 'android' AND coalesce(play_store_link, '') <> '' THEN 'play_store_link'
         WHEN mobile_type = 'ios' AND coalesce(ios_deep_link, '') <> '' THEN 'ios_deep_link'
         WHEN is_mobile AND coalesce(mobile_url, '') <> '' THEN 'mobile_url'
         WHEN coalesce(desktop_url, '') <> '' THEN 'desktop_url' ELSE 'url' END AS target_kind
  FROM rules_a),
resolved_a AS (
  SELECT *,
    CASE target_kind WHEN 'android_deep_link' THEN android_deep_link WHEN 'play_store_link' THEN play_store_link
         WHEN 'ios_deep_link' THEN ios_deep_link WHEN 'mobile_url' THEN mobile_url
         WHEN 'desktop_url' THEN desktop_url ELSE url END AS route_url,
    CASE WHEN NOT found THEN 'not_found' WHEN blocked THEN 'blocked'
         WHEN gate = 'challenge' THEN 'password_required' WHEN gate = 'rejected' THEN 'password_rejected'
         WHEN expired AND fallback_url IS NULL THEN 'expired' WHEN expired THEN 'fallback'
         ELSE 'redirected' END AS outcome
  FROM routed_a),
final_a AS (
  SELECT *,
    CASE outcome WHEN 'not_found' THEN 'https://home.example/' WHEN 'fallback' THEN fallback_url
                 WHEN 'redirected' THEN route_url END AS target_url,
    CAST(CASE WHEN outcome = 'not_found' THEN 302 WHEN outcome IN ('fallback', 'redirected') THEN http_status END AS INTEGER) AS final_status,
    outcome IN ('fallback', 'redirected') AND username IS NOT NULL AS log_click
  FROM resolved_a)
SELECT b.request_id, b.link_code, b.outcome AS outcome_before, b.target_url AS target_before,
       a.outcome AS outcome_after, a.target_url AS target_after
FROM final_b b JOIN final_a a ON a.request_id = b.request_id
WHERE b.outcome IS DISTINCT FROM a.outcome OR b.target_url IS DISTINCT FROM a.target_url
   OR b.final_status IS DISTINCT FROM a.final_status
