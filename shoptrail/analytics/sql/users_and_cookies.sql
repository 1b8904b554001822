SELECT total_users, (pairs // nullif(total_users, 0))::DOUBLE AS avg_cookies,
       ((200 * pairs + total_users) // nullif(2 * total_users, 0)) / 100 AS avg_cookies_exact
FROM (
    SELECT count(DISTINCT user_id) AS total_users, count(cookie_id) AS pairs
    FROM (SELECT DISTINCT user_id, cookie_id FROM user_cookies)
)
