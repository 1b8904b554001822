WITH staying AS (
    SELECT user_id FROM user_cookies
    WHERE user_id IS NOT NULL AND (
        start_date >= '2024-02-01' OR cookie_id IN (SELECT cookie_id FROM site_events WHERE received_at >= '2024-02-01')
    )
),
erased AS (
    SELECT user_id FROM user_cookies WHERE user_id IS NOT NULL UNION SELECT user_id FROM user_profiles
    EXCEPT FROM staying
),
cookies AS (
    SELECT DISTINCT user_id, cookie_id FROM user_cookies
    ANTI JOIN (FROM user_cookies SEMI JOIN staying USING (user_id)) USING (cookie_id)
    WHERE cookie_id IS NOT NULL
)
SELECT user_id,
       (SELECT count(*) FROM user_cookies WHERE user_id = erased.user_id) AS cookie_rows,
       (SELECT count(*) FROM user_profiles WHERE user_id = erased.user_id) AS profile_rows,
       (SELECT count(*) FROM cookies WHERE user_id = erased.user_id) AS erased_cookies,
       (SELECT count(*) FROM cookies JOIN site_events USING (cookie_id) WHERE user_id = erased.user_id) AS event_rows
FROM erased
