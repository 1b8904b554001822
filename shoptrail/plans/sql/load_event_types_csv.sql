SELECT numbers[1] AS event_type, texts[2] AS event_name
FROM {{delivered_fields}}
WHERE feed = 'event_types' AND reason IS NULL
