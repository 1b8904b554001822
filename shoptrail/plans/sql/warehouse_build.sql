-- The loaded feeds take the place of the input tables.
WITH site_events AS {{load_events_csv}},
user_cookies AS {{load_users_csv}},
event_identifier AS {{load_event_types_csv}},
page_hierarchy AS {{load_pages_csv}},
campaign_identifier AS {{load_campaigns_csv}}
SELECT 'events' AS table_name, count(*) AS row_count, NULL::BIGINT AS page_views, NULL::BIGINT AS cart_adds
FROM site_events
UNION ALL SELECT 'users', count(*), NULL, NULL FROM user_cookies
UNION ALL SELECT 'event_types', count(*), NULL, NULL FROM event_identifier
UNION ALL SELECT 'pages', count(*), NULL, NULL FROM page_hierarchy
UNION ALL SELECT 'campaigns', count(*), NULL, NULL FROM campaign_identifier
UNION ALL SELECT 'final_raw_data', count(*), NULL, NULL FROM {{final_raw_data}}
UNION ALL SELECT 'product_level_summary', count(*),
    coalesce(sum(page_views), 0)::BIGINT, coalesce(sum(cart_adds), 0)::BIGINT FROM {{product_level_summary}}
UNION ALL SELECT 'product_category_level_summary', count(*),
    coalesce(sum(page_views), 0)::BIGINT, coalesce(sum(cart_adds), 0)::BIGINT FROM {{product_category_level_summary}}
UNION ALL SELECT 'visit_summary', count(*),
    coalesce(sum(page_views), 0)::BIGINT, coalesce(sum(cart_adds), 0)::BIGINT FROM {{visit_summary}}
