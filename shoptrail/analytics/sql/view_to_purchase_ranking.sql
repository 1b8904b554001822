SELECT *, (row_number() OVER (
           PARTITION BY summary_level ORDER BY view_purchase_prcnt DESC NULLS LAST, product NULLS LAST
       ))::INTEGER AS place
FROM (
    SELECT summary_level, name AS product,
           ((20000 * cart_add_purchase + page_views) // nullif(2 * page_views, 0)) / 100 AS view_purchase_prcnt
    FROM {{funnel_levels}}
)
