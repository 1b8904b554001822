WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('month', min(start_date))::DATE AS cohort_month
        FROM user_cookies WHERE user_id IS NOT NULL GROUP BY user_id
    )
)
SELECT cohort_month, date_diff('month', cohort_month, event_time::DATE)::INTEGER AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_name = 'Purchase') AS buying_users,
       active_users / cohort_users AS retention
FROM {{user_events}} JOIN members USING (user_id)
WHERE event_time >= cohort_month
GROUP BY 1, 2, 3
