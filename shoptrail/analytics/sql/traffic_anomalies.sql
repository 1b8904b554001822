WITH calendar AS (
    SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE AS activity_date
    FROM site_events
),
days AS (
    SELECT activity_date, count(DISTINCT visit_id) AS visits
    FROM calendar LEFT JOIN site_events ON event_time::DATE = activity_date
    GROUP BY ALL
),
compared AS (
    SELECT today.activity_date, today.visits, median(earlier.visits)::DOUBLE AS expected_visits
    FROM days today JOIN days earlier ON today.activity_date - earlier.activity_date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, CASE WHEN visits > 1.5 * expected_visits THEN 'spike'
               WHEN visits < 0.5 * expected_visits THEN 'dip' ELSE 'normal' END AS verdict
FROM compared
