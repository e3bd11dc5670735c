-- The meta tags of each stored page with decoded content (table decoded).
WITH toks AS (
  SELECT page_id, url, fetched_at, t, i FROM (
    SELECT page_id, url, fetched_at, unnest(regexp_extract_all(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)|<meta(?:[\s/]+[^\s"''>/=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s"''>]*))?(?:[\s/]*[^\s"''>/=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s"''>]*))?)*)?[\s/]*>', 0)) AS t,
           generate_subscripts(regexp_extract_all(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)|<meta(?:[\s/]+[^\s"''>/=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s"''>]*))?(?:[\s/]*[^\s"''>/=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s"''>]*))?)*)?[\s/]*>', 0), 1) AS i
    FROM page_snapshots)
  WHERE lower(t[1:5]) = '<meta'),
attrs AS (
  SELECT page_id, i, regexp_extract_all(t[6:], '([^\s"''>/=]+)(?:\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]*))?', 1) AS names,
         regexp_extract_all(t[6:], '([^\s"''>/=]+)(?:\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]*))?', 2) AS vals
  FROM toks),
props AS (
  SELECT page_id, i,
    list_position(list_transform(names, lambda n: lower(n)), 'property') AS pp,
    list_position(list_transform(names, lambda n: lower(n)), 'content') AS cp, vals
  FROM attrs),
raw AS (
  SELECT page_id, i,
    CASE WHEN starts_with(vals[pp], '"') OR starts_with(vals[pp], '''') THEN vals[pp][2:-2] ELSE vals[pp] END AS property,
    CASE WHEN cp > 0 THEN CASE WHEN starts_with(vals[cp], '"') OR starts_with(vals[cp], '''') THEN vals[cp][2:-2] ELSE vals[cp] END ELSE '' END AS raw_content
  FROM props WHERE pp > 0),
pieces AS (
  SELECT page_id, i, property, string_split(raw_content, '&') AS parts FROM raw),
decoded AS (
  SELECT page_id, i, property,
    parts[1] || array_to_string(list_transform(parts[2:], lambda p:
      CASE WHEN regexp_matches(p, '^#[0-9]+;') THEN
             (CASE WHEN TRY_CAST(regexp_extract(p, '^#([0-9]+);', 1) AS HUGEINT) BETWEEN 1 AND 1114111
                    AND NOT TRY_CAST(regexp_extract(p, '^#([0-9]+);', 1) AS HUGEINT) BETWEEN 55296 AND 57343
                   THEN chr(CAST(regexp_extract(p, '^#([0-9]+);', 1) AS INTEGER)) ELSE chr(65533) END)
             || regexp_replace(p, '^#[0-9]+;', '')
           WHEN regexp_matches(p, '^#[xX][0-9a-fA-F]+;') THEN
             (CASE WHEN length(ltrim(regexp_extract(p, '^#[xX]([0-9a-fA-F]+);', 1), '0')) <= 6
                    AND TRY_CAST('0x' || regexp_extract(p, '^#[xX]([0-9a-fA-F]+);', 1) AS BIGINT) BETWEEN 1 AND 1114111
                    AND NOT TRY_CAST('0x' || regexp_extract(p, '^#[xX]([0-9a-fA-F]+);', 1) AS BIGINT) BETWEEN 55296 AND 57343
                   THEN chr(CAST(TRY_CAST('0x' || regexp_extract(p, '^#[xX]([0-9a-fA-F]+);', 1) AS BIGINT) AS INTEGER)) ELSE chr(65533) END)
             || regexp_replace(p, '^#[xX][0-9a-fA-F]+;', '')
           WHEN starts_with(p, 'amp;') THEN '&' || p[5:]
           WHEN starts_with(p, 'quot;') THEN '"' || p[6:]
           WHEN starts_with(p, 'lt;') THEN '<' || p[4:]
           WHEN starts_with(p, 'gt;') THEN '>' || p[4:]
           ELSE '&' || p END), '') AS content
  FROM pieces)
