WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS another
    FROM user_cookies a JOIN user_cookies b ON a.cookie_id = b.cookie_id AND a.user_id <> b.user_id
),
reach (origin, user_id) AS (
    SELECT user_id, user_id FROM user_cookies WHERE user_id IS NOT NULL
    UNION
    SELECT origin, another FROM reach JOIN links ON one = user_id WHERE another > origin
),
members AS (SELECT user_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
SELECT *
FROM members
JOIN (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_users, count(DISTINCT cookie_id) AS cluster_cookies
    FROM members JOIN user_cookies USING (user_id) GROUP BY ALL
) USING (cluster_id)
