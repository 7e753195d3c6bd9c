-- uses: stg_plays
WITH slots AS (
    SELECT
        range // 24 + 1 AS day_of_week,
        range % 24 AS hour,
        CASE
            WHEN hour < 5 OR hour > 20 THEN 'night'
            WHEN hour < 12 THEN 'morning'
            WHEN hour < 17 THEN 'afternoon'
            ELSE 'evening'
        END AS time_of_day
    FROM range(7 * 24)
),
filed AS (
    SELECT played_at AT TIME ZONE 'America/New_York' AS wall_clock, day_of_week, time_of_day
    FROM stg_plays p
    JOIN slots s ON s.hour = p.hour AND s.day_of_week = dayofweek(played_at AT TIME ZONE 'UTC') + 1
)
SELECT
    s.day_of_week,
    s.time_of_day,
    count(wall_clock) AS play_count,
    count(*) FILTER (f.day_of_week <> s.day_of_week OR f.time_of_day <> s.time_of_day) AS relabelled
FROM slots s
LEFT JOIN filed f ON s.hour = hour(wall_clock) AND s.day_of_week = dayofweek(wall_clock) + 1
GROUP BY ALL
