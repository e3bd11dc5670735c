-- Owner of each creation request from a live session.
WITH owners AS (
  SELECT s.request_id, nullif(u.username, '') AS username
  FROM link_submissions s LEFT JOIN user_sessions u ON u.session_id = s.session_id
   AND u.login_at <= s.submitted_at AND (u.logout_at IS NULL OR s.submitted_at < u.logout_at))
SELECT request_id, username FROM owners
