SELECT 'null_visit_id' AS check_name, count(*) AS violations FROM site_events WHERE visit_id IS NULL
UNION ALL SELECT 'null_cookie_id', count(*) FROM site_events WHERE cookie_id IS NULL
UNION ALL SELECT 'null_page_id', count(*) FROM site_events WHERE page_id IS NULL
UNION ALL SELECT 'null_event_type', count(*) FROM site_events WHERE event_type IS NULL
UNION ALL SELECT 'null_event_time', count(*) FROM site_events WHERE event_time IS NULL
UNION ALL SELECT 'unknown_cookie', count(cookie_id) FROM site_events ANTI JOIN user_cookies USING (cookie_id)
UNION ALL SELECT 'unknown_page', count(page_id) FROM site_events ANTI JOIN page_hierarchy USING (page_id)
UNION ALL SELECT 'unknown_type', count(event_type) FROM site_events ANTI JOIN event_identifier USING (event_type)
UNION ALL SELECT 'repeated_event', coalesce(sum(copies - 1), 0)::BIGINT FROM {{dedupe_events}}
UNION ALL SELECT 'visit_many_cookies', count(visit_id)
FROM (SELECT visit_id FROM site_events GROUP BY ALL HAVING min(cookie_id) <> max(cookie_id))
UNION ALL SELECT 'cookie_many_users', count(cookie_id)
FROM (SELECT cookie_id FROM user_cookies GROUP BY ALL HAVING min(user_id) <> max(user_id))
UNION ALL SELECT 'campaign_unknown_product', count(*)
FROM campaign_identifier ANTI JOIN page_hierarchy ON products = product_id
UNION ALL SELECT 'campaign_overlap', count(DISTINCT (a.campaign_id, b.campaign_id))
FROM campaign_identifier a JOIN campaign_identifier b
ON a.campaign_id < b.campaign_id AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
