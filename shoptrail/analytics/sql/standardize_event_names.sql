SELECT raw_name, standard_name, event_type, count(*) AS row_count
FROM staged_events JOIN {{event_name_spellings}} ON event_name IS NOT DISTINCT FROM raw_name
GROUP BY ALL
