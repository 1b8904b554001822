SELECT *, (dense_rank() OVER (ORDER BY purchase_pct DESC))::INTEGER AS place
FROM (
    SELECT campaign, count(*) AS visits,
           ((20000 * count(*) FILTER (impressions > 0) + visits) // (2 * visits)) / 100 AS impression_pct,
           ((20000 * count(*) FILTER (click > 0) + visits) // (2 * visits)) / 100 AS click_pct,
           ((20000 * count(*) FILTER (purchase > 0) + visits) // (2 * visits)) / 100 AS purchase_pct
    FROM {{visit_summary}}
    WHERE campaign IS NOT NULL
    GROUP BY campaign
)
