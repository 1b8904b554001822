-- Each level keeps, per visit and frequent pattern, the earliest step at which the pattern is complete.
WITH seen AS (SELECT visit_id, step, section FROM {{known_page_views}}),
total AS (SELECT count(DISTINCT visit_id) FROM seen),
ones AS (SELECT visit_id, [section] AS pattern, min(step) AS done FROM seen GROUP BY 1, 2),
twos AS (
    SELECT visit_id, list_append(ones.pattern, section) AS longer, min(step) AS done
    FROM ones JOIN seen USING (visit_id) WHERE step > ones.done GROUP BY 1, 2
),
frequent_twos AS (SELECT * FROM twos QUALIFY 50 * count(*) OVER (PARTITION BY longer) >= (FROM total)),
threes AS (
    SELECT visit_id, list_append(prefix.longer, section) AS longer, min(step) AS done
    FROM frequent_twos prefix JOIN seen USING (visit_id) WHERE step > prefix.done GROUP BY 1, 2
),
frequent_threes AS (SELECT * FROM threes QUALIFY 50 * count(*) OVER (PARTITION BY longer) >= (FROM total)),
fours AS (
    SELECT visit_id, list_append(prefix.longer, section) AS longer, min(step) AS done
    FROM frequent_threes prefix JOIN seen USING (visit_id) WHERE step > prefix.done GROUP BY 1, 2
)
SELECT longer[1] AS section_1, longer[2] AS section_2, longer[3] AS section_3, longer[4] AS section_4,
       count(*) AS visits, count(*) / (FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY longer
HAVING 50 * count(*) >= (FROM total)
