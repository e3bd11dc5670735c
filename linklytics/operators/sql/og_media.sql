-- Media entries with sub-properties attached to the latest root of their kind.
-- uses: decoded_tags
, tags AS (
  SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS pos, property, content
  FROM decoded),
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
  FROM entries)
SELECT page_id, kind, url, position, secure_url, type, width, height, alt FROM media
