WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER cookie + INTERVAL 30 MINUTES AS after_pause
    FROM site_events
    WHERE cookie_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW cookie AS (PARTITION BY cookie_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cookie_id ORDER BY event_time) AS pauses FROM marked
)
SELECT cookie_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) - count(visit_id) AS unlabelled, count(DISTINCT visit_id) AS visits
FROM numbered
GROUP BY cookie_id, pauses
