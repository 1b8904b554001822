SELECT page_id, count(*) AS timed_views, avg(dwell) AS mean_seconds,
       quantile_cont(dwell, 0.5) AS median_seconds, quantile_cont(dwell, 0.9) AS p90_seconds
FROM (SELECT page_id, (epoch_us(next_time) - epoch_us(event_time)) / 1e6 AS dwell FROM {{page_views}})
WHERE dwell IS NOT NULL
GROUP BY ALL
