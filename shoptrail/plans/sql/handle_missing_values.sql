SELECT * REPLACE (coalesce(cookie_id, 'unknown') AS cookie_id, coalesce(page_id, -1) AS page_id),
       site_events.cookie_id IS NULL OR site_events.page_id IS NULL AS was_filled
FROM site_events
WHERE visit_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
