SELECT (isodow(event_time) - 1)::INTEGER AS weekday_number, hour(event_time)::INTEGER AS hour_of_day,
       count(*) AS event_count, count(DISTINCT visit_id) AS visits
FROM site_events
WHERE event_time IS NOT NULL
GROUP BY ALL
