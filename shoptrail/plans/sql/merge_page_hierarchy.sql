WITH edition AS (
    SELECT numbers[1] AS page_id, texts[2] AS page_name, texts[3] AS product_category, numbers[4] AS product_id
    FROM {{delivered_fields}}
    WHERE feed = 'pages' AND reason IS NULL AND numbers[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY numbers[1] ORDER BY file_name DESC, line_no DESC) = 1
),
merged AS (
    SELECT *, 'unchanged' AS outcome FROM (FROM edition INTERSECT FROM page_hierarchy)
    UNION ALL
    SELECT *, if(page_id IN (SELECT page_id FROM page_hierarchy), 'updated', 'inserted')
    FROM (FROM edition EXCEPT FROM page_hierarchy)
    UNION ALL
    SELECT *, 'retired' FROM page_hierarchy WHERE page_id NOT IN (SELECT page_id FROM edition)
)
SELECT *, (SELECT count(*) FROM site_events WHERE site_events.page_id = merged.page_id) AS logged_events FROM merged
