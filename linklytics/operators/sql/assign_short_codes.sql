-- Next free sequence numbers and their base-62 codes, encoded digit by digit.
-- uses: parsed_submissions
, acc AS (SELECT request_id, row_number() OVER (ORDER BY request_id) AS i FROM parsed WHERE error IS NULL),
base AS (SELECT coalesce(max(seq), 0) AS b FROM links),
cand AS (SELECT b + k AS n FROM base, range(1, (SELECT count(*) FROM acc) + (SELECT count(*) FROM links) + 9) t(k)),
enc(n, rest, code) AS (
  SELECT n, n, '' FROM cand
  UNION ALL
  SELECT n, (rest - 1) // 62, substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', CAST((rest - 1) % 62 + 1 AS INTEGER), 1) || code FROM enc WHERE rest > 0),
free AS (
  SELECT n, code, row_number() OVER (ORDER BY n) AS i FROM enc
  WHERE rest = 0 AND code NOT IN (SELECT link_id FROM links WHERE link_id IS NOT NULL)
    AND code NOT IN ('login-user', 'signup-user', 'auth', 'logout', 'favicon.ico', 'links', 'link-auth', 'index.html')),
codes AS (SELECT a.request_id, f.n AS seq, f.code AS link_id FROM acc a JOIN free f ON f.i = a.i)
SELECT request_id, seq, link_id, 'https://lnk.example/' || link_id AS short_url FROM codes
