SELECT *, ((20000 * drop_offs + views) // (2 * views)) / 100 AS drop_off_pct
FROM (
    SELECT page_id, page_name, count(*) AS views, count(*) FILTER (next_page IS NULL AND NOT purchased) AS drop_offs
    FROM {{known_page_views}}
    GROUP BY ALL
)
