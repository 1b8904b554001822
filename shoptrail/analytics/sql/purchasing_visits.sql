-- The visits that have a purchase.
SELECT DISTINCT visit_id FROM {{named_events}} WHERE event_name = 'Purchase' AND visit_id IS NOT NULL
