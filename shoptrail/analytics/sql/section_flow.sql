SELECT section AS from_section, next_section AS to_section, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY section) AS move_share
FROM {{known_page_views}}
WHERE next_section IS NOT NULL
GROUP BY section, next_section
