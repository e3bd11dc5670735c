-- Distinct clicks with the country of their latest successful lookup.
WITH best AS (SELECT click_id, arg_max(country, (looked_up_at, -unicode_rank)) AS country FROM (
                SELECT *, dense_rank() OVER (ORDER BY country) AS unicode_rank FROM country_patches WHERE country IS NOT NULL)
              GROUP BY click_id)
SELECT DISTINCT c.click_id, c.link_id, c.clicked_at, c.campaign, c.source, c.medium, c.os, c.browser,
       c.device_type, c.referrer, c.ip, coalesce(b.country, c.country) AS country
FROM click_log c LEFT JOIN best b ON b.click_id = c.click_id
