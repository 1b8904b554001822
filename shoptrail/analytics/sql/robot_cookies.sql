WITH paced AS (
    SELECT *, count(*) OVER (
        PARTITION BY cookie_id ORDER BY epoch_us(event_time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS pace
    FROM (
        SELECT DISTINCT cookie_id, page_id, event_time FROM {{named_events}}
        WHERE event_name = 'Page View' AND cookie_id IS NOT NULL AND page_id IS NOT NULL AND event_time IS NOT NULL
    )
)
SELECT cookie_id, max(pace) AS peak_views, first(event_time ORDER BY pace DESC, event_time) AS peak_time,
       count(*) AS views, count(*) / (SELECT count(*) FROM paced) AS view_share
FROM paced
GROUP BY cookie_id
HAVING max(pace) >= 30
