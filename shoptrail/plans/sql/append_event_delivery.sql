WITH appended AS (
    SELECT * EXCLUDE (event_date) FROM {{load_events_csv}} EXCEPT SELECT * EXCLUDE (received_at) FROM site_events
)
SELECT event_time::DATE AS event_date, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_appended, count(*) AS rows_after
FROM (SELECT event_time, false AS is_new FROM site_events UNION ALL SELECT event_time, true FROM appended)
GROUP BY ALL
