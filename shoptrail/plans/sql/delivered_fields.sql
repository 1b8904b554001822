-- Each delivered data line with its fields as text, number, date and time, and the reason why it doesn't load.
WITH feeds (feed, kinds) AS (
    VALUES ('events', ['text', 'text', 'number', 'number', 'time']), ('users', ['number', 'text', 'date']),
           ('event_types', ['number', 'text']), ('pages', ['number', 'text', 'text', 'number']),
           ('campaigns', ['number', 'number', 'text', 'date', 'date'])
),
data_lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') || ',' AS line
    FROM (FROM csv_lines UNION ALL FROM lookup_csv_lines) JOIN feeds USING (feed)
    WHERE line_no <> 1 AND line <> ','
),
split AS (
    SELECT *, regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           regexp_extract_all(line, '("([^"]|"")*"|[^",]*),', 1) AS raw_fields
    FROM data_lines
),
unquoted AS (
    SELECT *, [nullif(nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''), 'NULL') FOR f IN raw_fields] AS texts
    FROM split
),
typed AS (
    SELECT *,
           [if(regexp_full_match(f, '\d{1,18}'), try_cast(f AS BIGINT), NULL) FOR f IN texts] AS numbers,
           [if(regexp_full_match(f, '\d\d-\d\d-\d{4}') AND f[7:10] <> '0000', try_strptime(f, '%d-%m-%Y')::DATE, NULL)
            FOR f IN texts] AS dates,
           [if(regexp_full_match(f, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?') AND f[7:10] <> '0000',
               try_strptime(f, ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M:%S.%g']), NULL) FOR f IN texts] AS times
    FROM unquoted
),
checked AS (
    SELECT *, well_quoted AND len(texts) = len(kinds) AS well_shaped,
           [i FOR i IN range(1, len(kinds) + 1) IF texts[i] IS NOT NULL AND CASE kinds[i]
               WHEN 'number' THEN numbers[i] IS NULL WHEN 'date' THEN dates[i] IS NULL
               WHEN 'time' THEN times[i] IS NULL ELSE false END][1] AS misfit
    FROM typed
)
SELECT file_name, line_no, feed, line_text, texts, numbers, dates, times,
       CASE WHEN NOT well_shaped THEN 'shape' WHEN misfit IS NOT NULL THEN 'value' END AS reason,
       if(well_shaped, misfit, NULL)::INTEGER AS bad_field
FROM checked
