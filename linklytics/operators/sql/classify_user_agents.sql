-- Browser, platform and device labels by ordered substring rules.
WITH r AS (SELECT DISTINCT request_id, lower(user_agent) AS ua FROM redirect_requests)
SELECT request_id,
  CASE WHEN contains(ua, 'edg/') THEN 'Edge' WHEN contains(ua, 'samsungbrowser') THEN 'Samsung Internet'
       WHEN contains(ua, 'opera mini') OR contains(ua, 'opera/') OR contains(ua, 'opr/') THEN 'Opera'
       WHEN contains(ua, 'firefox/') THEN 'Firefox' WHEN contains(ua, 'chrome/') THEN 'Chrome'
       WHEN contains(ua, 'safari/') THEN 'Safari' END AS browser,
  CASE WHEN contains(ua, 'android') THEN 'Android' WHEN contains(ua, 'iphone') THEN 'iPhone'
       WHEN contains(ua, 'ipad') THEN 'iPad' WHEN contains(ua, 'windows') THEN 'Windows'
       WHEN contains(ua, 'macintosh') THEN 'Macintosh' WHEN contains(ua, 'linux') OR contains(ua, 'x11') THEN 'Linux' END AS os,
  CASE WHEN contains(ua, 'ipad') OR (contains(ua, 'android') AND NOT contains(ua, 'mobile')) THEN 'Tablet'
       WHEN contains(ua, 'iphone') OR contains(ua, 'mobile') OR contains(ua, 'opera mini') THEN 'Phone'
       WHEN contains(ua, 'android') OR contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'windows')
         OR contains(ua, 'macintosh') OR contains(ua, 'linux') OR contains(ua, 'x11') THEN 'Computer' END AS device_type
FROM r
