WITH joined AS (SELECT * FROM site_events JOIN page_hierarchy USING (page_id)),
entries AS (
    SELECT 'events' AS ranking, page_name, count(visit_id) AS hits FROM joined GROUP BY page_name
    UNION ALL
    SELECT 'views', page_name, count(*) FROM joined JOIN event_identifier USING (event_type)
    WHERE event_name = 'Page View' GROUP BY page_name
)
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY hits DESC, page_name))::INTEGER AS place,
       page_name, hits
FROM entries
QUALIFY place <= 3
