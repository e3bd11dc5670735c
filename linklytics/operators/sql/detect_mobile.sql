-- Android, iOS or unknown client, and whether it is mobile.
WITH r AS (SELECT DISTINCT request_id, lower(user_agent) AS ua FROM redirect_requests)
SELECT request_id,
  CASE WHEN coalesce(contains(ua, 'android'), false) THEN 'android'
       WHEN coalesce(contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'ipod'), false) THEN 'ios'
       ELSE 'unknown' END AS mobile_type,
  coalesce(contains(ua, 'android') OR contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'ipod')
           OR contains(ua, 'mobile') OR contains(ua, 'opera mini'), false) AS is_mobile
FROM r
