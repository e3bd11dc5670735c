-- Sites that visitors are sent to, with requests, links and owners.
-- uses: resolved_requests
, sent AS (
  SELECT *, regexp_extract(regexp_replace(regexp_replace(target_url, '^\s+|\s+$', '', 'g'), '^([^/?#]+:)?//', ''), '^[^/?#]*') AS authority
  FROM final WHERE outcome IN ('redirected', 'fallback') AND target_url IS NOT NULL)
SELECT lower(regexp_replace(list_last(string_split(authority, '@')), ':[0-9]+$', '')) AS host, count(*) AS requests,
       count(DISTINCT link_code) AS links, count(DISTINCT username) AS owners, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM sent GROUP BY ALL
