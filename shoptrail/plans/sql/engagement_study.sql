WITH usable AS (
    SELECT visit_id, cookie_id, page_id, event_type, event_time, 1 AS copies FROM {{handle_missing_values}}
    UNION ALL
    SELECT * EXCLUDE (event_name) FROM {{clean_events}} WHERE event_type IS NOT NULL
),
clean_log AS (SELECT DISTINCT * EXCLUDE (copies) FROM usable),
ledger AS (
    SELECT (SELECT count(*) FROM site_events) + (SELECT count(*) FROM staged_events) AS given,
           (SELECT coalesce(sum(copies), 0) FROM usable) AS used, (SELECT count(*) FROM clean_log) AS kept
)
SELECT 'clean_log' AS result_name, unnest(['row_count', 'left_out', 'repeats']) AS measure,
       unnest([kept, given - used, used - kept])::DOUBLE AS figure
FROM ledger
UNION ALL
-- The clean log takes the place of the site's.
FROM (WITH site_events AS (FROM clean_log) FROM {{study_totals}})
