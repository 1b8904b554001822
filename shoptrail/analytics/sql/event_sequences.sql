WITH runs AS (
    SELECT visit_id, event_type AS first_type, lead(event_type, 1) OVER visit AS second_type,
           lead(event_type, 2) OVER visit AS third_type
    FROM (
        SELECT DISTINCT visit_id, event_time, event_type, page_id FROM {{named_events}}
        WHERE visit_id IS NOT NULL AND event_time IS NOT NULL AND event_name IS NOT NULL
    )
    WINDOW visit AS (PARTITION BY visit_id ORDER BY event_time, event_type)
),
counted AS (
    SELECT first_type, second_type, third_type, count(*) AS occurrences, count(DISTINCT visit_id) AS visits
    FROM runs WHERE third_type IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY occurrences DESC, first_type, second_type, third_type))::INTEGER AS place, *
FROM counted
QUALIFY place <= 20
