WITH trimmed AS (
    SELECT nullif(nullif(trim(visit_id, ' '), ''), 'NULL') AS visit_id,
           coalesce(nullif(nullif(trim(cookie_id, ' '), ''), 'NULL'), 'unknown') AS cookie_id,
           coalesce(page_id, -1) AS page_id, nullif(nullif(trim(event_name, ' '), ''), 'NULL') AS raw_name, event_time
    FROM {{retype_staged_events}}
)
SELECT visit_id, cookie_id, page_id, event_type, standard_name AS event_name, event_time, count(*) AS copies
FROM trimmed JOIN {{event_name_spellings}} USING (raw_name)
WHERE visit_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
