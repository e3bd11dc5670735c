-- Enriched click rows of served redirects of owned links.
-- uses: resolved_requests
SELECT request_id AS click_id, link_code AS link_id, requested_at AS clicked_at,
  coalesce(coalesce(TRY(url_decode(replace(CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), '=') + 1) ELSE '' END, '+', ' '))), CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), '=') + 1) ELSE '' END), '') AS campaign,
  coalesce(coalesce(TRY(url_decode(replace(CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), '=') + 1) ELSE '' END, '+', ' '))), CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), '=') + 1) ELSE '' END), '') AS source,
  coalesce(coalesce(TRY(url_decode(replace(CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), '=') + 1) ELSE '' END, '+', ' '))), CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), '=') + 1) ELSE '' END), '') AS medium,
  os, browser, device_type, coalesce(referrer, '') AS referrer, client_ip AS ip, country_name AS country
FROM (SELECT *, CASE WHEN contains(ua, 'edg/') THEN 'Edge' WHEN contains(ua, 'samsungbrowser') THEN 'Samsung Internet'
       WHEN contains(ua, 'opera mini') OR contains(ua, 'opera/') OR contains(ua, 'opr/') THEN 'Opera'
       WHEN contains(ua, 'firefox/') THEN 'Firefox' WHEN contains(ua, 'chrome/') THEN 'Chrome'
       WHEN contains(ua, 'safari/') THEN 'Safari' END AS browser,
  CASE WHEN contains(ua, 'android') THEN 'Android' WHEN contains(ua, 'iphone') THEN 'iPhone'
       WHEN contains(ua, 'ipad') THEN 'iPad' WHEN contains(ua, 'windows') THEN 'Windows'
       WHEN contains(ua, 'macintosh') THEN 'Macintosh' WHEN contains(ua, 'linux') OR contains(ua, 'x11') THEN 'Linux' END AS os,
  CASE WHEN contains(ua, 'ipad') OR (contains(ua, 'android') AND NOT contains(ua, 'mobile')) THEN 'Tablet'
       WHEN contains(ua, 'iphone') OR contains(ua, 'mobile') OR contains(ua, 'opera mini') THEN 'Phone'
       WHEN contains(ua, 'android') OR contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'windows')
         OR contains(ua, 'macintosh') OR contains(ua, 'linux') OR contains(ua, 'x11') THEN 'Computer' END AS device_type FROM final WHERE log_click)
