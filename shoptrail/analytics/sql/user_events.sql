-- Every event once for each distinct user of its cookie.
SELECT *
FROM {{named_events}}
JOIN (SELECT DISTINCT user_id, cookie_id FROM user_cookies WHERE user_id IS NOT NULL) USING (cookie_id)
