SELECT *, ((20000 * purchasing_visits + visits) // nullif(2 * visits, 0)) / 100 AS purchase_prcnt
FROM (
    SELECT (SELECT count(DISTINCT visit_id) FROM site_events) AS visits,
           (SELECT count(*) FROM {{purchasing_visits}}) AS purchasing_visits
)
