WITH sizes (result_name, figure) AS (
    SELECT 'product_level_summary', count(*) FROM {{product_level_summary}}
    UNION ALL SELECT 'product_category_level_summary', count(*) FROM {{product_category_level_summary}}
    UNION ALL SELECT 'visit_summary', count(*) FROM {{visit_summary}}
    UNION ALL SELECT 'monthly_visits', count(*) FROM {{monthly_visits}}
    UNION ALL SELECT 'event_type_counts', count(*) FROM {{event_type_counts}}
    UNION ALL SELECT 'top_pages', count(*) FROM {{top_pages}}
    UNION ALL SELECT 'category_activity', count(*) FROM {{category_activity}}
    UNION ALL SELECT 'purchase_events_by_product', count(*) FROM {{purchase_events_by_product}}
    UNION ALL SELECT 'funnel_leaders', count(*) FROM {{funnel_leaders}}
    UNION ALL SELECT 'view_to_purchase_ranking', count(*) FROM {{view_to_purchase_ranking}}
    UNION ALL SELECT 'average_conversion_rates', count(*) FROM {{average_conversion_rates}}
    UNION ALL SELECT 'campaign_user_exposure', count(*) FROM {{campaign_user_exposure}}
    UNION ALL SELECT 'campaign_visit_share', count(*) FROM {{campaign_visit_share}}
)
SELECT result_name, 'row_count' AS measure, figure::DOUBLE AS figure FROM sizes
UNION ALL
SELECT 'users_and_cookies', * FROM (SELECT 1::DOUBLE AS row_count, COLUMNS(*)::DOUBLE FROM {{users_and_cookies}})
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'purchase_visit_pct', * FROM (SELECT 1::DOUBLE AS row_count, COLUMNS(*)::DOUBLE FROM {{purchase_visit_pct}})
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'checkout_no_purchase', * FROM (SELECT 1::DOUBLE AS row_count, COLUMNS(*)::DOUBLE FROM {{checkout_no_purchase}})
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'purchase_ad_mix', * FROM (SELECT 1::DOUBLE AS row_count, COLUMNS(*)::DOUBLE FROM {{purchase_ad_mix}})
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
