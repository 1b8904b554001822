SELECT 100 * count(*) FILTER (ads = [1, 1]) // nullif(count(*), 0) AS rate_of_impressions_and_click,
       100 * count(*) FILTER (ads = [1, 0]) // nullif(count(*), 0) AS rate_of_impressions_but_notclick,
       100 * count(*) FILTER (ads = [0, 1]) // nullif(count(*), 0) AS rate_of_notimpressions_but_click,
       100 * count(*) FILTER (ads = [1, 1]) // nullif(count(*) FILTER (ads[1] = 1), 0)
           AS purchase_percentage_on_clicking_impressions
FROM (SELECT [impressions, click] AS ads FROM {{visit_summary}} WHERE purchase = 1)
