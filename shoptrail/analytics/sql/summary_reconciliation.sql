WITH matched AS (
    SELECT event_name, event_name IS NOT NULL AND product_id IS NOT NULL AS on_product,
           (SELECT count(*) FROM user_cookies WHERE user_cookies.cookie_id = logged.cookie_id) AS user_rows,
           (SELECT count(*) FROM campaign_identifier WHERE products = product_id) AS campaign_rows,
           event_name IS NOT NULL AND page_name IS NOT NULL AS known
    FROM {{named_events}} AS logged LEFT JOIN page_hierarchy USING (page_id)
)
SELECT event_name, count(*) AS logged,
       sum(greatest(user_rows, 1) * greatest(campaign_rows, 1))::BIGINT AS in_final_raw_data,
       count(*) FILTER (on_product) AS in_funnel, sum(if(known, user_rows, 0))::BIGINT AS in_visit_summary,
       count(*) FILTER (NOT known OR user_rows = 0) AS dropped,
       sum(if(known AND user_rows > 1, user_rows - 1, 0))::BIGINT AS multiplied
FROM matched
GROUP BY event_name
