SELECT visits.*, batches
FROM {{visit_summary}} visits
JOIN (
    SELECT user_id, visit_id, count(DISTINCT date_trunc('quarter', received_at)) AS batches
    FROM site_events
    JOIN event_identifier USING (event_type) JOIN page_hierarchy USING (page_id) JOIN user_cookies USING (cookie_id)
    GROUP BY ALL
) arrivals ON visits.user_id IS NOT DISTINCT FROM arrivals.user_id
          AND visits.visit_id IS NOT DISTINCT FROM arrivals.visit_id
