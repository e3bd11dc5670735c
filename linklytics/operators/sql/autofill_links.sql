-- Link fields filled from the preview of the latest snapshot of its URL.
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
  FROM page_snapshots s),
loc AS (SELECT page_id, pos, content FROM tags WHERE property = 'og:locale'),
loc_first AS (SELECT page_id, min(pos) AS p FROM loc WHERE content <> '' GROUP BY page_id),
locs AS (
  SELECT s.page_id, (SELECT l.content FROM loc l JOIN loc_first f ON f.page_id = l.page_id AND f.p = l.pos WHERE l.page_id = s.page_id) AS locale,
    coalesce((SELECT list(l.content ORDER BY l.pos) FROM loc l JOIN loc_first f ON f.page_id = l.page_id
              WHERE l.page_id = s.page_id AND l.pos > f.p), []) AS alternates
  FROM page_snapshots s),
mt AS (
  SELECT page_id, pos, property, content, regexp_extract(property, '^og:(image|video|audio)(:|$)', 1) AS kind FROM tags),
mk AS (SELECT *, property = 'og:' || kind AS is_root FROM mt WHERE kind <> ''),
mk2 AS (SELECT * FROM mk WHERE is_root OR (kind = 'image' AND property IN ('og:image:width', 'og:image:height', 'og:image:alt', 'og:image:type', 'og:image:secure_url')) OR (kind = 'video' AND property IN ('og:video:width', 'og:video:height', 'og:video:type', 'og:video:secure_url')) OR (kind = 'audio' AND property IN ('og:audio:type', 'og:audio:secure_url'))),
attached AS (
  SELECT s.page_id, s.kind, s.pos, s.is_root, s.property, s.content,
    coalesce((SELECT r.content FROM mk2 r WHERE r.page_id = s.page_id AND r.kind = s.kind AND r.is_root AND r.pos <= s.pos
              ORDER BY r.pos DESC LIMIT 1), '') AS url
  FROM mk2 s),
entries AS (
  SELECT page_id, kind, url, min(pos) AS first_pos,
    coalesce(arg_max(content, pos) FILTER (WHERE property = 'og:' || kind || ':secure_url'), '') AS secure_url,
    coalesce(arg_max(content, pos) FILTER (WHERE property = 'og:' || kind || ':type'), '') AS type,
    coalesce(arg_max(content, pos) FILTER (WHERE property = 'og:' || kind || ':width'), '') AS width,
    coalesce(arg_max(content, pos) FILTER (WHERE property = 'og:' || kind || ':height'), '') AS height,
    coalesce(arg_max(content, pos) FILTER (WHERE property = 'og:' || kind || ':alt'), '') AS alt
  FROM attached GROUP BY page_id, kind, url),
media AS (
  SELECT page_id, kind, url, CAST(row_number() OVER (PARTITION BY page_id, kind ORDER BY first_pos) AS INTEGER) AS position,
    secure_url, type,
    CASE WHEN kind IN ('image', 'video') THEN width END AS width,
    CASE WHEN kind IN ('image', 'video') THEN height END AS height,
    CASE WHEN kind = 'image' THEN alt END AS alt
  FROM entries),
previews AS (
  SELECT s.page_id, s.url AS page_url,
    coalesce(sc.title, '') AS title, coalesce(sc.type, '') AS type, coalesce(sc.url, '') AS url,
    coalesce(sc.description, '') AS description, coalesce(sc.site_name, '') AS site_name,
    coalesce(sc.determiner, '') AS determiner, coalesce(lo.locale, '') AS locale, lo.alternates,
    coalesce((SELECT list(struct_pack(url := m.url, secure_url := m.secure_url, type := m.type, width := m.width,
              height := m.height, alt := m.alt) ORDER BY m.position) FROM media m WHERE m.page_id = s.page_id AND m.kind = 'image'), []) AS images,
    coalesce((SELECT list(struct_pack(url := m.url, secure_url := m.secure_url, type := m.type, width := m.width,
              height := m.height) ORDER BY m.position) FROM media m WHERE m.page_id = s.page_id AND m.kind = 'video'), []) AS videos,
    coalesce((SELECT list(struct_pack(url := m.url, secure_url := m.secure_url, type := m.type) ORDER BY m.position)
              FROM media m WHERE m.page_id = s.page_id AND m.kind = 'audio'), []) AS audios
  FROM page_snapshots s JOIN scal sc ON sc.page_id = s.page_id JOIN locs lo ON lo.page_id = s.page_id),
best AS (SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM page_snapshots GROUP BY url)
SELECT l.link_id,
  CASE WHEN b.page_id IS NOT NULL THEN p.title ELSE l.link_name END AS link_name,
  CASE WHEN b.page_id IS NOT NULL THEN p.site_name ELSE l.link_tag END AS link_tag,
  CASE WHEN b.page_id IS NOT NULL THEN p.description ELSE l.link_description END AS link_description,
  CASE WHEN b.page_id IS NOT NULL THEN p.images[1].url END AS image_url,
  b.page_id IS NOT NULL AND NOT (p.title = '' AND p.site_name = '' AND p.description = '') AS has_preview
FROM links l LEFT JOIN best b ON b.url = l.url LEFT JOIN previews p ON p.page_id = b.page_id
