-- The loaded feeds take the place of the input tables.
WITH site_events AS {{load_events_csv}},
user_cookies AS {{load_users_csv}},
event_identifier AS {{load_event_types_csv}},
page_hierarchy AS {{load_pages_csv}},
campaign_identifier AS {{load_campaigns_csv}}
SELECT 'product_level_summary' AS result_name, * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (page_name)))::DOUBLE
    FROM {{product_level_summary}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'product_category_level_summary', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (product_category)))::DOUBLE
    FROM {{product_category_level_summary}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'visit_summary', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (user_id, visit_id, visit_start_time,
        campaign, cart_products)))::DOUBLE
    FROM {{visit_summary}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'users_and_cookies', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(*))::DOUBLE
    FROM {{users_and_cookies}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'monthly_visits', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (months)))::DOUBLE
    FROM {{monthly_visits}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'event_type_counts', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (event_type, event_name)))::DOUBLE
    FROM {{event_type_counts}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'purchase_visit_pct', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(*))::DOUBLE
    FROM {{purchase_visit_pct}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'checkout_no_purchase', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(*))::DOUBLE
    FROM {{checkout_no_purchase}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'top_pages', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (ranking, page_name)))::DOUBLE
    FROM {{top_pages}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'category_activity', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (product_category)))::DOUBLE
    FROM {{category_activity}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'purchase_events_by_product', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (product_id)))::DOUBLE
    FROM {{purchase_events_by_product}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'funnel_leaders', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (summary_level, measure, leader)))::DOUBLE
    FROM {{funnel_leaders}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'view_to_purchase_ranking', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (summary_level, product)))::DOUBLE
    FROM {{view_to_purchase_ranking}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'average_conversion_rates', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (summary_level)))::DOUBLE
    FROM {{average_conversion_rates}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'campaign_user_exposure', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (campaign, user_id)))::DOUBLE
    FROM {{campaign_user_exposure}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'purchase_ad_mix', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(*))::DOUBLE
    FROM {{purchase_ad_mix}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'campaign_visit_share', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (campaign)))::DOUBLE
    FROM {{campaign_visit_share}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
