-- First non-empty og:locale and every later one.
-- uses: decoded_tags
, tags AS (
  SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS pos, property, content
  FROM decoded),
loc AS (SELECT page_id, pos, content FROM tags WHERE property = 'og:locale'),
loc_first AS (SELECT page_id, min(pos) AS p FROM loc WHERE content <> '' GROUP BY page_id),
locs AS (
  SELECT s.page_id, (SELECT l.content FROM loc l JOIN loc_first f ON f.page_id = l.page_id AND f.p = l.pos WHERE l.page_id = s.page_id) AS locale,
    coalesce((SELECT list(l.content ORDER BY l.pos) FROM loc l JOIN loc_first f ON f.page_id = l.page_id
              WHERE l.page_id = s.page_id AND l.pos > f.p), []) AS alternates
  FROM page_snapshots s)
SELECT page_id, locale, alternates FROM locs
