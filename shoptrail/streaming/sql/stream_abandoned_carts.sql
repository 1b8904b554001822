WITH marked AS (
    SELECT *, event_name = 'Add to Cart' AND product_id IS NOT NULL AS is_add,
           event_time > lag(event_time) OVER visit + INTERVAL 30 MINUTES AS after_pause
    FROM {{named_events}} LEFT JOIN page_hierarchy USING (page_id)
    WHERE visit_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW visit AS (PARTITION BY visit_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY visit_id ORDER BY event_time) AS pauses FROM marked
)
SELECT visit_id, min(event_time) AS burst_start, max(event_time) AS burst_end,
       max(event_time) FILTER (is_add) AS last_add_time, count(DISTINCT product_id) FILTER (is_add) AS product_count
FROM numbered
GROUP BY visit_id, pauses
HAVING product_count > 0 AND (max(event_time) FILTER (event_name = 'Purchase') >= last_add_time) IS NOT TRUE
