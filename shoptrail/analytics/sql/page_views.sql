-- Distinct complete page views, with their place in the visit and the view that follows.
SELECT *, row_number() OVER visit AS step, lead(page_id) OVER visit AS next_page,
       lead(event_time) OVER visit AS next_time, visit_id IN {{purchasing_visits}} AS purchased
FROM (
    SELECT DISTINCT visit_id, page_id, event_time
    FROM {{named_events}}
    WHERE event_name = 'Page View' AND visit_id IS NOT NULL AND page_id IS NOT NULL AND event_time IS NOT NULL
)
WINDOW visit AS (PARTITION BY visit_id ORDER BY event_time, page_id)
