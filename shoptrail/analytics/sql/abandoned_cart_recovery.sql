WITH adds AS (SELECT * FROM {{cart_adds}} JOIN user_cookies USING (cookie_id)
              WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
abandoned AS (
    SELECT user_id, visit_id, product_id, max(event_time) AS abandoned_at FROM adds WHERE NOT purchased GROUP BY ALL
)
SELECT *, (
    SELECT min(event_time) FROM adds
    WHERE purchased AND adds.user_id = abandoned.user_id AND adds.product_id = abandoned.product_id
      AND event_time > abandoned_at AND event_time <= abandoned_at + INTERVAL 336 HOURS
) AS recovered_at
FROM abandoned
