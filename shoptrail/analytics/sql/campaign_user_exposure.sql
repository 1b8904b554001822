SELECT campaign, user_id, count(*) FILTER (impressions > 0) AS impressions_count,
       count(*) FILTER (impressions = 0) AS no_impressions_count
FROM {{visit_summary}}
GROUP BY ALL
