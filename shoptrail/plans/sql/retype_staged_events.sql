WITH trimmed AS (
    SELECT visit_id, cookie_id, event_name, nullif(nullif(trim(page_id, ' '), ''), 'NULL') AS page_text,
           nullif(nullif(trim(event_time, ' '), ''), 'NULL') AS time_text
    FROM staged_events
)
SELECT visit_id, cookie_id,
       if(regexp_full_match(page_text, '\d{1,18}'), try_cast(page_text AS BIGINT), NULL) AS page_id,
       event_name,
       if(regexp_full_match(time_text, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
              AND time_text[7:10] <> '0000',
          try_strptime(time_text, ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M:%S.%g']), NULL) AS event_time,
       page_text IS NOT NULL AND page_id IS NULL AS page_id_failed,
       time_text IS NOT NULL AND event_time IS NULL AS event_time_failed
FROM trimmed
