SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS event_count, count(DISTINCT visit_id) AS visits,
       count(*) FILTER (event_name = 'Page View') AS page_views,
       count(*) FILTER (event_name = 'Add to Cart') AS cart_adds,
       count(*) FILTER (event_name = 'Purchase') AS purchases,
       count(*) FILTER (event_name = 'Ad Impression') AS impressions,
       count(*) FILTER (event_name = 'Ad Click') AS ad_clicks
FROM {{named_events}}
WHERE event_time IS NOT NULL
GROUP BY ALL
