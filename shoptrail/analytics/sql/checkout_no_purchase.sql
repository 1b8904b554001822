SELECT *, (10000 - (20000 * total_purchases + total_checkout) // nullif(2 * total_checkout, 0)) / 100 AS prcnt
FROM (
    SELECT count(*) FILTER (page_id = 12 AND event_name <> 'Purchase') AS total_checkout,
           count(*) FILTER (event_name = 'Purchase') AS total_purchases
    FROM {{named_events}}
)
