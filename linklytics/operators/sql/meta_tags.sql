-- Meta tags with a property attribute, in document order, content decoded.
-- uses: decoded_tags
, tags AS (
  SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS pos, property, content
  FROM decoded)
SELECT page_id, pos, property, content FROM tags
