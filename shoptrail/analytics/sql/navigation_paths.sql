WITH openings AS (
    SELECT visit_id, purchased, string_agg(page_name, ' > ' ORDER BY step) AS page_path
    FROM {{known_page_views}} WHERE step <= 4 GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, page_path))::INTEGER AS place, page_path,
       count(*) AS visits, count(*) FILTER (purchased) AS purchasing_visits
FROM openings
GROUP BY page_path
QUALIFY place <= 50
