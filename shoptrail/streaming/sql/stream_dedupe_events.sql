SELECT DISTINCT * EXCLUDE (received_at) FROM site_events WHERE event_time IS NOT NULL
