WITH RECURSIVE seen AS {{known_page_views}},
links AS (
    SELECT page_id, next_page FROM seen WHERE next_page IS NOT NULL GROUP BY page_id, next_page
    QUALIFY 50 * count(*) >= sum(count(*)) OVER (PARTITION BY page_id)
),
entry AS (SELECT page_id FROM seen WHERE step = 1 GROUP BY page_id ORDER BY count(*) DESC, page_id LIMIT 1),
walks (page_id, clicks) AS (
    SELECT page_id, 0 FROM entry
    UNION
    SELECT next_page, clicks + 1 FROM walks JOIN links USING (page_id)
    WHERE clicks < (SELECT count(*) FROM page_hierarchy)
)
SELECT page_id, page_name, min(clicks) AS click_depth
FROM page_hierarchy LEFT JOIN walks USING (page_id)
GROUP BY ALL
