WITH starting AS (
    SELECT user_id, cookie_id, min(start_date) AS old_date, true AS was_there FROM user_cookies GROUP BY 1, 2
),
changes AS (
    SELECT numbers[1] AS user_id, texts[2] AS cookie_id, dates[3] AS new_date
    FROM {{delivered_fields}}
    WHERE feed = 'users' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY numbers[1], texts[2] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT user_id, cookie_id, coalesce(new_date, old_date) AS start_date,
       CASE WHEN was_there IS NULL THEN 'inserted'
            WHEN start_date IS DISTINCT FROM old_date THEN 'updated' ELSE 'unchanged' END AS outcome
FROM starting FULL JOIN changes USING (user_id, cookie_id)
WHERE user_id IS NOT NULL AND cookie_id IS NOT NULL
