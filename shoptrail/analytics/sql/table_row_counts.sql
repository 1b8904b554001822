SELECT 'site_events' AS table_name, count(*) AS row_count FROM site_events
UNION ALL SELECT 'user_cookies', count(*) FROM user_cookies
UNION ALL SELECT 'event_identifier', count(*) FROM event_identifier
UNION ALL SELECT 'page_hierarchy', count(*) FROM page_hierarchy
UNION ALL SELECT 'campaign_identifier', count(*) FROM campaign_identifier
