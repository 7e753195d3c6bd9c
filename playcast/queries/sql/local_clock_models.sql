-- uses: plays_enriched
SELECT * EXCLUDE (wall_clock) REPLACE (
    dayofweek(wall_clock) + 1 AS day_of_week,
    month(wall_clock) AS month,
    CASE
        WHEN hour(wall_clock) < 5 OR hour(wall_clock) > 20 THEN 'night'
        WHEN hour(wall_clock) < 12 THEN 'morning'
        WHEN hour(wall_clock) < 17 THEN 'afternoon'
        ELSE 'evening'
    END AS time_of_day
)
FROM (SELECT *, played_at AT TIME ZONE 'America/New_York' AS wall_clock FROM plays_enriched)
