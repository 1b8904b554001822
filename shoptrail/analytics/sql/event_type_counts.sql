SELECT event_type, event_name, count(*) AS counts
FROM site_events JOIN event_identifier USING (event_type)
GROUP BY ALL
ORDER BY event_type
