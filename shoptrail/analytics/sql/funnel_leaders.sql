SELECT summary_level, measure, name AS leader, amount
FROM (
    SELECT summary_level, name,
           unnest(['most_viewed', 'most_cart_adds', 'most_cart_adds_not_purchased',
                   'most_purchased', 'most_abandoned']) AS measure,
           unnest([page_views, cart_adds, cart_adds, cart_add_purchase, cart_add_not_purchase]) AS amount
    FROM {{funnel_levels}}
)
QUALIFY row_number() OVER (PARTITION BY summary_level, measure ORDER BY amount DESC, name NULLS LAST) = 1
