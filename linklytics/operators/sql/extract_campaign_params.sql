-- Campaign, source and medium from each link's destination query string.
SELECT link_id, coalesce(coalesce(TRY(url_decode(replace(CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), '=') + 1) ELSE '' END, '+', ' '))), CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'campaign')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'camapgin')[1]), '=') + 1) ELSE '' END), '') AS campaign,
  coalesce(coalesce(TRY(url_decode(replace(CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), '=') + 1) ELSE '' END, '+', ' '))), CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'source')[1]), '=') + 1) ELSE '' END), '') AS source,
  coalesce(coalesce(TRY(url_decode(replace(CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), '=') + 1) ELSE '' END, '+', ' '))), CASE WHEN contains(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), '=') THEN substr(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), strpos(coalesce(list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'medium')[1], list_filter(string_split(regexp_extract(url, '^[^?]*\?([^#]*)', 1), '&'), lambda p: split_part(p, '=', 1) = 'meidum')[1]), '=') + 1) ELSE '' END), '') AS medium
FROM links
