-- Existing codes one letter away from a requested unknown code.
WITH unknown AS (SELECT link_code, count(*) AS requests FROM {{extract_link_codes}} WHERE link_code NOT IN (SELECT link_id FROM links) GROUP BY ALL)
SELECT link_code, requests, link_id AS suggestion FROM unknown, links
WHERE abs(length(link_code) - length(link_id)) <= 1 AND levenshtein(link_code, link_id) = 1
