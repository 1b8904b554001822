SELECT file_name, count(*) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected,
       min(times[5]) FILTER (reason IS NULL) AS first_event_time,
       max(times[5]) FILTER (reason IS NULL) AS last_event_time
FROM {{delivered_fields}}
WHERE feed = 'events'
GROUP BY ALL
