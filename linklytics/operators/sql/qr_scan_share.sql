-- Clicks and likely QR scans of QR-enabled links per UTC day.
SELECT link_id, (clicked_at AT TIME ZONE 'UTC')::DATE AS click_date, count(*) AS clicks,
       count(*) FILTER (referrer = '' AND lower(trim(device_type)) = 'phone') AS scans, scans / clicks AS share
FROM (SELECT DISTINCT * FROM click_log) SEMI JOIN (SELECT link_id FROM links WHERE qr_code) USING (link_id)
GROUP BY ALL
