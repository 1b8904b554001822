WITH first_users AS (
    SELECT DISTINCT user_id, cookie_id FROM user_cookies WHERE user_id IS NOT NULL AND cookie_id IS NOT NULL
),
merged_events AS (
    SELECT * EXCLUDE (received_at) FROM site_events
    UNION ALL
    (SELECT * EXCLUDE (event_date) FROM {{load_events_csv}} EXCEPT SELECT * EXCLUDE (received_at) FROM site_events)
),
merged_users AS (SELECT user_id, cookie_id FROM {{upsert_user_cookies}}),
merged_pages AS (SELECT * EXCLUDE (outcome, logged_events) FROM {{merge_page_hierarchy}}),
whole_lines AS (FROM {{delivered_fields}} WHERE reason IS NULL AND list_count(texts) = len(texts)),
new_types AS (
    SELECT numbers[1] AS event_type, texts[2] AS event_name FROM whole_lines WHERE feed = 'event_types'
    QUALIFY row_number() OVER (PARTITION BY numbers[1] ORDER BY file_name DESC, line_no DESC) = 1
),
merged_types AS (FROM new_types UNION ALL FROM event_identifier ANTI JOIN new_types USING (event_type)),
new_campaigns AS (
    SELECT numbers[1] AS campaign_id, numbers[2] AS products, texts[3] AS campaign_name,
           dates[4] AS start_date, dates[5] AS end_date
    FROM whole_lines WHERE feed = 'campaigns'
    QUALIFY row_number() OVER (PARTITION BY numbers[1], numbers[2] ORDER BY file_name DESC, line_no DESC) = 1
),
merged_campaigns AS (
    FROM new_campaigns UNION ALL FROM campaign_identifier ANTI JOIN new_campaigns USING (campaign_id, products)
),
earlier AS (WITH user_cookies AS (FROM first_users) FROM {{visit_summary}}),
later AS (
    WITH site_events AS (FROM merged_events), user_cookies AS (FROM merged_users),
         page_hierarchy AS (FROM merged_pages), event_identifier AS (FROM merged_types),
         campaign_identifier AS (FROM merged_campaigns)
    FROM {{visit_summary}}
)
SELECT later.*, CASE WHEN earlier.page_views IS NULL THEN 'inserted'
                     WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged' ELSE 'updated' END AS outcome
FROM later LEFT JOIN earlier
ON later.user_id IS NOT DISTINCT FROM earlier.user_id AND later.visit_id IS NOT DISTINCT FROM earlier.visit_id
