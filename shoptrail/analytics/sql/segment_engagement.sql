SELECT attribute, coalesce(nullif(lower(trim(raw, ' ')), ''), 'unknown') AS segment,
       count(DISTINCT user_id) AS user_count, count(*) AS visits, count(*) FILTER (purchase > 0) AS purchasing_visits,
       ((20000 * purchasing_visits + visits) // (2 * visits)) / 100 AS purchase_pct
FROM {{visit_summary}}
JOIN (
    SELECT user_id, unnest(['age_band', 'gender', 'home_region', 'signup_channel']) AS attribute,
           unnest([age_band, gender, home_region, signup_channel]) AS raw
    FROM user_profiles
) USING (user_id)
GROUP BY 1, 2
