WITH owned AS {{user_events}},
clicked AS (
    SELECT bought.user_id, bought.event_time AS purchase_time, max(ad.event_time) AS click_time
    FROM (SELECT * FROM owned WHERE event_name = 'Purchase' AND event_time IS NOT NULL) bought
    LEFT JOIN (SELECT * FROM owned WHERE event_name = 'Ad Click') ad
        ON ad.user_id = bought.user_id
        AND ad.event_time BETWEEN bought.event_time - INTERVAL 168 HOURS AND bought.event_time
    GROUP BY ALL
)
SELECT *, (
    SELECT min(campaign_id) FROM campaign_identifier WHERE click_time > start_date AND click_time < end_date
) AS campaign_id
FROM clicked
