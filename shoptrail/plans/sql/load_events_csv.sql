SELECT texts[1] AS visit_id, texts[2] AS cookie_id, numbers[3] AS page_id, numbers[4] AS event_type,
       times[5] AS event_time, times[5]::DATE AS event_date
FROM {{delivered_fields}}
WHERE feed = 'events' AND reason IS NULL
