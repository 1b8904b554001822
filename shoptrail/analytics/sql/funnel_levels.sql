-- Both funnel summaries as one table.
SELECT 'product' AS summary_level, page_name AS name, * EXCLUDE (page_name) FROM {{product_level_summary}}
UNION ALL
SELECT 'category', * FROM {{product_category_level_summary}}
