SELECT event_time::DATE AS event_date, count(*) AS event_count, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 60) AS over_minute, count(*) FILTER (delay > 3600) AS over_hour,
       count(*) FILTER (delay > 86400) AS over_day, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM site_events)
WHERE event_time IS NOT NULL
GROUP BY ALL
