SELECT visit_id, cookie_id, page_id, event_type, event_time, min(received_at) AS received_at, count(*) AS copies
FROM site_events
GROUP BY ALL
