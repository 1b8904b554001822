SELECT numbers[1] AS user_id, texts[2] AS cookie_id, dates[3] AS start_date
FROM {{delivered_fields}}
WHERE feed = 'users' AND reason IS NULL
