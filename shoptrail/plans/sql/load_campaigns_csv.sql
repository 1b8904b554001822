SELECT numbers[1] AS campaign_id, numbers[2] AS products, texts[3] AS campaign_name,
       dates[4] AS start_date, dates[5] AS end_date
FROM {{delivered_fields}}
WHERE feed = 'campaigns' AND reason IS NULL
