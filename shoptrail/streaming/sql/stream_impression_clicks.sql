WITH ads AS (
    SELECT DISTINCT visit_id, page_id, event_time, event_name FROM {{named_events}}
    WHERE visit_id IS NOT NULL AND page_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT shown.visit_id, shown.page_id, shown.event_time AS impression_time, clicked.event_time AS click_time
FROM (FROM ads WHERE event_name = 'Ad Impression') shown
LEFT JOIN (FROM ads WHERE event_name = 'Ad Click') clicked
    ON shown.visit_id = clicked.visit_id AND shown.page_id = clicked.page_id
    AND clicked.event_time BETWEEN shown.event_time AND shown.event_time + INTERVAL 300 SECONDS
