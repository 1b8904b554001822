SELECT numbers[1] AS page_id, texts[2] AS page_name, texts[3] AS product_category, numbers[4] AS product_id
FROM {{delivered_fields}}
WHERE feed = 'pages' AND reason IS NULL
