WITH rates AS (
    SELECT campaign, CASE WHEN click > 0 THEN 'clicked' WHEN impressions > 0 THEN 'seen' ELSE 'none' END AS exposure,
           count(*) AS visits, count(*) FILTER (purchase > 0) AS purchasing_visits,
           purchasing_visits / visits AS purchase_rate
    FROM {{visit_summary}}
    GROUP BY 1, 2
)
SELECT rates.*, rates.purchase_rate / nullif(base.purchase_rate, 0) AS uplift
FROM rates LEFT JOIN rates base ON base.exposure = 'none' AND base.campaign IS NOT DISTINCT FROM rates.campaign
