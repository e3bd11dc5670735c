-- The six scalar Open Graph properties; the last tag wins.
-- uses: decoded_tags
, tags AS (
  SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS pos, property, content
  FROM decoded),
scal AS (
  SELECT s.page_id, (SELECT t.content FROM tags t WHERE t.page_id = s.page_id AND t.property = 'og:title' ORDER BY t.pos DESC LIMIT 1) AS title,
    (SELECT t.content FROM tags t WHERE t.page_id = s.page_id AND t.property = 'og:type' ORDER BY t.pos DESC LIMIT 1) AS type,
    (SELECT t.content FROM tags t WHERE t.page_id = s.page_id AND t.property = 'og:url' ORDER BY t.pos DESC LIMIT 1) AS url,
    (SELECT t.content FROM tags t WHERE t.page_id = s.page_id AND t.property = 'og:description' ORDER BY t.pos DESC LIMIT 1) AS description,
    (SELECT t.content FROM tags t WHERE t.page_id = s.page_id AND t.property = 'og:site_name' ORDER BY t.pos DESC LIMIT 1) AS site_name,
    (SELECT t.content FROM tags t WHERE t.page_id = s.page_id AND t.property = 'og:determiner' ORDER BY t.pos DESC LIMIT 1) AS determiner
  FROM page_snapshots s)
SELECT page_id, title, type, url, description, site_name, determiner FROM scal
