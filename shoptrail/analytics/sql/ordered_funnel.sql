WITH timed AS (
    SELECT * FROM {{named_events}} LEFT JOIN page_hierarchy USING (page_id)
    WHERE visit_id IS NOT NULL AND event_time IS NOT NULL
),
viewed AS (
    SELECT visit_id, NULL::TIMESTAMP AS since, min(event_time) AS reached FROM timed
    WHERE event_name = 'Page View' AND product_id IS NOT NULL GROUP BY visit_id
),
added AS (
    SELECT visit_id, viewed.reached AS since, min(event_time) AS reached FROM timed JOIN viewed USING (visit_id)
    WHERE event_name = 'Add to Cart' AND product_id IS NOT NULL AND event_time >= viewed.reached GROUP BY 1, 2
),
checked AS (
    SELECT visit_id, added.reached AS since, min(event_time) AS reached FROM timed JOIN added USING (visit_id)
    WHERE event_name = 'Page View' AND page_id = 12 AND event_time >= added.reached GROUP BY 1, 2
),
bought AS (
    SELECT visit_id, checked.reached AS since, min(event_time) AS reached FROM timed JOIN checked USING (visit_id)
    WHERE event_name = 'Purchase' AND event_time >= checked.reached GROUP BY 1, 2
),
arrivals AS (
    SELECT 1 AS step_no, * FROM viewed UNION ALL SELECT 2, * FROM added
    UNION ALL SELECT 3, * FROM checked UNION ALL SELECT 4, * FROM bought
)
SELECT step_no, count(reached) AS visits,
       count(reached) / nullif(lag(count(reached)) OVER (ORDER BY step_no), 0) AS share_of_previous,
       avg(epoch_us(reached) - epoch_us(since)) / 1e6 AS mean_seconds
FROM (VALUES (1), (2), (3), (4)) steps (step_no) LEFT JOIN arrivals USING (step_no)
GROUP BY step_no
