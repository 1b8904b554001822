SELECT name AS campaign, count(campaign) AS visits,
       (100 * count(campaign) // nullif(sum(count(campaign)) OVER (), 0))::BIGINT AS percentage
FROM (SELECT DISTINCT lower(campaign_name) AS name FROM campaign_identifier WHERE campaign_name IS NOT NULL)
LEFT JOIN {{visit_summary}} ON lower(campaign) = name
GROUP BY name
