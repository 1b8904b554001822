SELECT year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month_number, monthname(event_time) AS months,
       count(DISTINCT visit_id) AS visits
FROM site_events
GROUP BY ALL
ORDER BY year NULLS FIRST, month_number
