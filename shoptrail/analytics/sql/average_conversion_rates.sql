-- Ratios are whole multiples of 1e-20, rounded up so that an exact tie isn't missed.
WITH ratios AS (
    SELECT summary_level,
           (cart_adds * 100000000000000000000 + page_views - 1) // nullif(page_views, 0) AS to_cart,
           (cart_add_purchase * 100000000000000000000 + cart_adds - 1) // nullif(cart_adds, 0) AS to_purchase
    FROM {{funnel_levels}}
)
SELECT summary_level,
       ((sum(to_cart) // count(to_cart) + 5000000000000000) // 10000000000000000) / 100 AS avg_rate_viewtocart,
       ((sum(to_purchase) // count(to_purchase) + 5000000000000000) // 10000000000000000) / 100
           AS avg_rate_carttopurchase
FROM (VALUES ('product'), ('category')) levels (summary_level) LEFT JOIN ratios USING (summary_level)
GROUP BY ALL
