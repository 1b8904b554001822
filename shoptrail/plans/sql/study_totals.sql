SELECT 'segment_engagement' AS result_name, * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (attribute, segment)))::DOUBLE
    FROM {{segment_engagement}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'campaign_performance', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (campaign)))::DOUBLE
    FROM {{campaign_performance}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'event_sequences', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (first_type, second_type, third_type)))::DOUBLE
    FROM {{event_sequences}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'peak_activity', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(*))::DOUBLE
    FROM {{peak_activity}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'top_pages', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (ranking, page_name)))::DOUBLE
    FROM {{top_pages}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'navigation_paths', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (page_path)))::DOUBLE
    FROM {{navigation_paths}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'drop_off_points', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (page_id, page_name)))::DOUBLE
    FROM {{drop_off_points}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'section_flow', * FROM (
    SELECT count(*)::DOUBLE AS row_count, sum(COLUMNS(* EXCLUDE (from_section, to_section)))::DOUBLE
    FROM {{section_flow}}
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
