-- The short code of every request that asks for one.
WITH req AS (SELECT DISTINCT * FROM redirect_requests),
codes AS (
  SELECT request_id, requested_at, code AS link_code FROM (
    SELECT request_id, requested_at,
      split_part(CASE WHEN starts_with(p, '/') THEN p[2:] ELSE p END, '/', 1) AS code
    FROM (SELECT request_id, requested_at, regexp_extract(path, '^[^?#]*') AS p FROM req))
  WHERE code <> '' AND code NOT IN ('login-user', 'signup-user', 'auth', 'logout', 'favicon.ico', 'links', 'link-auth', 'index.html'))
SELECT request_id, requested_at, link_code FROM codes
