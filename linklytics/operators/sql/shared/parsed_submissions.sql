-- Creation requests with typed fields and their first error (table parsed).
WITH RECURSIVE
sub AS (SELECT request_id, submitted_at, session_id, regexp_replace(body, '^\s+|\s+$', '', 'g') AS t FROM link_submissions),
js AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS b FROM sub),
fields AS (
  SELECT request_id, submitted_at, session_id, b,
    CASE WHEN json_type(b, '$.longUrl') = 'VARCHAR' THEN b->>'$.longUrl' END AS long_url,
    CASE WHEN json_type(b, '$.name') = 'VARCHAR' THEN b->>'$.name' END AS name,
    CASE WHEN json_type(b, '$.tag') = 'VARCHAR' THEN b->>'$.tag' END AS tag,
    CASE WHEN json_type(b, '$.description') = 'VARCHAR' THEN b->>'$.description' END AS description,
    CASE WHEN json_type(b, '$.http_status') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(b->>'$.http_status' AS INTEGER) END AS http_status,
    CASE WHEN json_type(b, '$.qr_code') = 'BOOLEAN' THEN (b->>'$.qr_code')::BOOLEAN END AS qr_code,
    json_type(b, '$.expiration') AS exp_type,
    CASE WHEN json_type(b, '$.expiration') = 'VARCHAR' THEN b->>'$.expiration' END AS exp_text,
    CASE WHEN b IS NOT NULL THEN coalesce(json_type(b, '$.psswd') = 'VARCHAR' AND b->>'$.psswd' <> '', false) END AS has_password,
    CASE WHEN json_type(b, '$.not_found_url') = 'VARCHAR' THEN b->>'$.not_found_url' END AS not_found_url,
    CASE WHEN json_type(b, '$.android_deep_link') = 'VARCHAR' THEN b->>'$.android_deep_link' END AS android_deep_link,
    CASE WHEN json_type(b, '$.ios_deep_link') = 'VARCHAR' THEN b->>'$.ios_deep_link' END AS ios_deep_link,
    CASE WHEN json_type(b, '$.play_store_link') = 'VARCHAR' THEN b->>'$.play_store_link' END AS play_store_link,
    CASE WHEN json_type(b, '$.mobile_url') = 'VARCHAR' THEN b->>'$.mobile_url' END AS mobile_url,
    CASE WHEN json_type(b, '$.desktop_url') = 'VARCHAR' THEN b->>'$.desktop_url' END AS desktop_url,
    CASE WHEN json_type(b, '$.country_block') = 'ARRAY' THEN from_json(b->'$.country_block', '["VARCHAR"]') END AS country_block,
    CASE WHEN json_type(b, '$.campaign') = 'OBJECT' THEN struct_pack(name := b->>'$.campaign.name', medium := b->>'$.campaign.medium',
         source := b->>'$.campaign.source', term := b->>'$.campaign.term', content := b->>'$.campaign.content', id := b->>'$.campaign.id') END AS campaign
  FROM js),
stamped AS (
  SELECT *,
    exp_type IS NULL OR exp_type = 'NULL' OR coalesce(exp_text = '', false) AS exp_absent,
    CASE WHEN regexp_full_match(exp_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
      THEN timezone('UTC', CASE WHEN length(exp_text) = 16 THEN try_strptime(replace(exp_text, 'T', ' '), '%Y-%m-%d %H:%M')
                                 ELSE try_strptime(replace(exp_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) END AS stamp
  FROM fields),
parsed AS (
  SELECT request_id, submitted_at, session_id,
    CASE WHEN b IS NULL THEN 'malformed_json' WHEN coalesce(long_url, '') = '' THEN 'missing_url'
         WHEN NOT exp_absent AND stamp IS NULL THEN 'bad_expiration' END AS error,
    long_url, name, tag, description, http_status, qr_code,
    CASE WHEN NOT exp_absent THEN stamp END AS expires_at, has_password, not_found_url, android_deep_link,
    ios_deep_link, play_store_link, mobile_url, desktop_url, country_block, campaign
  FROM stamped)
