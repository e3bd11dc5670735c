-- Typed fields of each creation body and the first error.
-- uses: parsed_submissions
SELECT request_id, error, long_url, name, tag, description, http_status, qr_code, expires_at, has_password,
  not_found_url, android_deep_link, ios_deep_link, play_store_link, mobile_url, desktop_url, country_block, campaign
FROM parsed
