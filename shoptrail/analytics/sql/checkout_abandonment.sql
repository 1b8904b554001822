SELECT *, ((20000 * abandoned_visits + checkout_visits) // nullif(2 * checkout_visits, 0)) / 100 AS prcnt
FROM (
    SELECT count(DISTINCT visit_id) AS checkout_visits,
           count(DISTINCT visit_id) FILTER (visit_id NOT IN {{purchasing_visits}}) AS abandoned_visits
    FROM {{named_events}}
    WHERE event_name = 'Page View' AND page_id = 12
)
