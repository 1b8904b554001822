SELECT *, row_count AS rows_kept FROM (
    SELECT 'final_raw_data' AS table_name, count(*) AS row_count, 15 AS column_count,
        NULL::BIGINT AS page_views, NULL::BIGINT AS cart_adds FROM {{final_raw_data}}
    UNION ALL SELECT 'product_level_summary', count(*), 5,
        coalesce(sum(page_views), 0)::BIGINT, coalesce(sum(cart_adds), 0)::BIGINT FROM {{product_level_summary}}
    UNION ALL SELECT 'product_category_level_summary', count(*), 5, coalesce(sum(page_views), 0)::BIGINT,
        coalesce(sum(cart_adds), 0)::BIGINT FROM {{product_category_level_summary}}
    UNION ALL SELECT 'visit_summary', count(*), 10,
        coalesce(sum(page_views), 0)::BIGINT, coalesce(sum(cart_adds), 0)::BIGINT FROM {{visit_summary}}
)
