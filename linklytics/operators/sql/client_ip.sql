-- First valid address among forwarded, remote and real-IP headers.
WITH req AS (SELECT DISTINCT * FROM redirect_requests),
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
  LEFT JOIN country_names n ON n.country_code = g.country_code)
SELECT request_id, client_ip FROM ips
