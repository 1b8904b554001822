-- Each imported name and its trimmed form, with the lookup entry that it spells, if any.
WITH names AS (
    SELECT event_name FROM staged_events UNION SELECT trim(event_name, ' ') FROM staged_events
    UNION SELECT event_name FROM event_identifier
),
folded AS (
    SELECT event_name,
           translate(event_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(9) || chr(160), 'abcdefghijklmnopqrstuvwxyz')
               AS letters
    FROM names
)
SELECT raw.event_name AS raw_name, coalesce(known.event_name, raw.event_name) AS standard_name, event_type
FROM folded raw LEFT JOIN (FROM folded JOIN event_identifier USING (event_name)) known USING (letters)
QUALIFY row_number() OVER (PARTITION BY raw.event_name ORDER BY event_type) = 1
